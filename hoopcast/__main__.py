"""Forecast every requested matchup from a folder of CSV results."""

import argparse
import logging
from collections.abc import Sequence

from hoopcast.models.training import TreeSettings
from hoopcast.plans.forecast.job import run_forecast
from hoopcast.session import build_session

TREE_OPTIONS = {
    "trees": "trees per model",
    "learning_rate": "the weight of each further tree",
    "max_depth": "the depth of a tree",
    "bins": "how many values of an input a split may choose from",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hoopcast", description=__doc__)
    parser.add_argument("data_dir", help="the folder with the ten CSV input files")
    parser.add_argument("out_path", help="the forecast file to write or replace")
    parser.add_argument("chart_dir", help="the folder for the three chart tables")
    for name, help_text in TREE_OPTIONS.items():
        flag = f"--{name.replace('_', '-')}"
        default = getattr(TreeSettings, name)
        parser.add_argument(flag, type=type(default), default=default, help=help_text)
    parser.add_argument(
        "--model-dir", help="a further folder in which to keep the final models"
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(message)s")
    logging.getLogger("hoopcast").setLevel(logging.INFO)
    spark = build_session()
    settings = TreeSettings(**{name: getattr(args, name) for name in TREE_OPTIONS})
    forecast = run_forecast(
        spark, args.data_dir, args.out_path, args.chart_dir, settings
    )
    if args.model_dir:
        forecast.models.save(spark, args.model_dir)


if __name__ == "__main__":
    main()
