"""Built-in licence texts and one-line notices, plus a reader for custom catalogues."""

from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.session import create_small_df

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Common aliases for each licence, keyed by SPDX id.
NAMES = {
    "0BSD": ("Zero-Clause BSD License",),
    "AGPL-3.0": (
        "GNU Affero General Public License, version 3",
        "GNU AGPLv3",
        "AGPLv3",
    ),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("3-Clause BSD License", "New BSD License"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal", "CC0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPLv2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPLv3", "GPLv3"),
    "ISC": (),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": (
        "GNU Lesser General Public License, version 3",
        "GNU LGPLv3",
        "LGPLv3",
    ),
    "MIT": ("Expat License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
}
# The parts of a notice such as "This work is licensed under the MIT License".
NOTICE_SUBJECTS = (
    "",
    *(f"This {noun} is" for noun in ("code", "file", "project", "software", "work")),
)
NOTICE_VERBS = ("distributed", "licensed", "published", "released")
NOTICE_CONNECTORS = ("under", "under a", "under the", "under the terms of the")


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue, with one (`license`, `text`) row per text variant."""
    return create_small_df(
        spark,
        [*_read_full_texts(), *_generate_notices()],
        "license string, text string",
    )


def long_license_digests(spark: SparkSession) -> DataFrame:
    """Load precomputed (`license`, `digest`) rows for long licences such as the GPL.

    The digests come from running `licenses.license_digests` on the full official texts. Texts with
    an appendix also have variants truncated just before and just after the end-of-terms line.
    """
    lines = (
        Path(__file__)
        .with_name("license_digests.tsv")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    return create_small_df(
        spark, map(str.split, lines), "license string, digest string"
    )


def read_catalog(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory of `<license>.txt` files (the SPDX licence list layout)."""
    files = spark.read.text(directory, wholetext=True, pathGlobFilter="*.txt")
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt\z", "")
    return files.select(license_id.alias("license"), F.col("value").alias("text"))


def _read_full_texts() -> Iterator[tuple[str, str]]:
    """Yield (SPDX id, text) for each file in `license_texts`, with and without common headers."""
    for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt")):
        spdx_id, body = path.stem, path.read_text(encoding="utf-8")
        titles = [
            f"{article} {name}"
            for name in _license_aliases(spdx_id)
            for article in ("", "The")
        ]
        for title in ("", f"The {spdx_id} License ({spdx_id})", *titles):
            for rights_notice in ("", "All rights reserved."):
                yield spdx_id, f"{title}\n{rights_notice}\n{body}"


def _generate_notices() -> Iterator[tuple[str, str]]:
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    prefixes = [
        f"{s} {verb} {connector}"
        for s in NOTICE_SUBJECTS
        for verb in NOTICE_VERBS
        for connector in NOTICE_CONNECTORS
    ]
    for spdx_id in NAMES:
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        for prefix in ("License:", *prefixes):
            yield from (
                (spdx_id, f"{prefix} {name}") for name in _license_aliases(spdx_id)
            )


def _license_aliases(spdx_id: str) -> tuple[str, ...]:
    return (spdx_id, f"{spdx_id} License", *NAMES[spdx_id])
