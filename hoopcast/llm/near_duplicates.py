"""Near-duplicate detection using MinHash LSH candidates verified by exact Jaccard similarity.

A single LSH bucket may hold a third of the corpus, so its pairs are never enumerated. Instead:

1. Documents with identical shingle sets are deduplicated into one node.
2. Each node in a bucket is compared with the bucket's most central node (the hub) and labelled with
   its highest-ranked matching hub. This resolves a dense cluster in linear time.
3. Buckets that still have multiple labels may contain more edges. Their nodes go through an exact
   prefix filter, which only pairs nodes that have different labels and share a rare shingle.
4. Labels joined by verified edges are merged into connected components.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.distributed.components import connected_components
from hoopcast.llm.columns import passthrough_struct, document_key, text_or_empty
from hoopcast.llm.minhash import MinHashSettings, full_shingle_sets, compute_sketches
from hoopcast.llm.tables import materialize_and_clean_shuffle


def near_duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Documents are linked if their word shingle sets have a Jaccard similarity of at least
    `min_percent`. `component_id` is the minimum id in the connected component, and `kept` flags the
    rows with that id. Rows with no words or a null id are never linked and always kept. Rows that
    share an id are each evaluated on their own text.
    """
    return _assign_duplicate_groups(docs, settings).drop("key")


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` keeps, deduplicated by id and text."""
    retained_keys = (
        _assign_duplicate_groups(docs, settings).filter("kept").select("key")
    )
    keyed = docs.select(passthrough_struct(docs, ()), document_key().alias("key"))
    return (
        keyed.join(retained_keys, "key", "semi").dropDuplicates(["key"]).select("row.*")
    )


def _assign_duplicate_groups(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    sketches = materialize_and_clean_shuffle(
        compute_sketches(texts, settings), "sketches"
    )
    doc_id = F.col("key.doc_id")
    can_link = doc_id.isNotNull() & (F.col("n_shingles") > 0)
    nodes = (
        sketches.filter(can_link)
        .groupBy("set_digest")
        .agg(F.min("key").alias("key"), F.any_value("bands").alias("bands"))
    )
    nodes = materialize_and_clean_shuffle(
        nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    members = _find_components(nodes, texts, settings).join(nodes, "node")
    members = materialize_and_clean_shuffle(
        members.select("set_digest", "component", doc_id), "members"
    )
    min_ids = members.groupBy("component").agg(F.min("doc_id").alias("lowest_id"))
    groups = members.join(
        materialize_and_clean_shuffle(min_ids, "components"), "component"
    )
    # An isolated node is its own component, identified by its minimum document id.
    groups = nodes.join(groups, "set_digest", "left").select(
        "set_digest", F.coalesce("lowest_id", doc_id).alias("lowest_id")
    )
    component_id = F.when(can_link, F.col("lowest_id")).otherwise(doc_id)
    return sketches.join(
        materialize_and_clean_shuffle(groups, "groups"), "set_digest", "left"
    ).select(
        "key",
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(doc_id).alias("kept"),
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Assign a `component` to each `node` that shares an LSH bucket with another node."""
    bands = nodes.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = materialize_and_clean_shuffle(
        bands.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    entries = materialize_and_clean_shuffle(
        bands.join(shared_buckets, "bucket"), "entries"
    )
    # A node's centrality is the total size of its shared buckets.
    centrality = entries.groupBy("node").agg(F.sum("count").alias("meets"))
    ranks = materialize_and_clean_shuffle(
        centrality.select("node", F.struct("meets", "node").alias("rank")), "ranks"
    )
    hubs = entries.join(ranks, "node").groupBy("bucket").agg(F.max("rank").alias("hub"))
    spokes = entries.join(materialize_and_clean_shuffle(hubs, "hubs"), "bucket").filter(
        "node != hub.node"
    )
    spokes = materialize_and_clean_shuffle(
        spokes.select("bucket", "node", "hub"), "spokes"
    )

    candidate_texts = texts.join(
        nodes.join(ranks, "node", "semi").select("key", "node"), "key"
    )
    node_shingles = materialize_and_clean_shuffle(
        full_shingle_sets(candidate_texts.dropDuplicates(["node"]), settings), "sets"
    )
    hub_pairs = spokes.select(
        "node", "hub", F.col("hub.node").alias("other")
    ).distinct()
    hub_edges = materialize_and_clean_shuffle(
        _verify_pairs(hub_pairs, node_shingles, settings), "hub-links"
    )
    labels = ranks.union(hub_edges.select("node", "hub")).groupBy("node")
    labels = materialize_and_clean_shuffle(
        labels.agg(F.max("rank").alias("label")), "labels"
    )

    unresolved = node_shingles.join(_filter_mixed_bucket_nodes(spokes, labels), "node")
    prefix_edges = _verify_pairs(
        _prefix_filter_pairs(unresolved, settings), node_shingles, settings
    )
    edges = hub_edges.select("node", "other").union(
        prefix_edges.select("node", "other")
    )
    return _merge_linked_labels(
        labels.select("node", F.col("label.node").alias("label")), edges
    )


def _filter_mixed_bucket_nodes(spokes: DataFrame, labels: DataFrame) -> DataFrame:
    """Filter `labels` to nodes in buckets with multiple labels, ignoring each bucket's hub."""
    label = F.col("label.node")
    by_bucket = spokes.join(labels, "node").groupBy("bucket")
    bucket_flags = by_bucket.agg((F.min(label) < F.max(label)).alias("mixed"))
    unresolved = spokes.join(
        materialize_and_clean_shuffle(bucket_flags.filter("mixed"), "mixed-buckets"),
        "bucket",
        "semi",
    )
    return labels.join(unresolved.select("node").distinct(), "node", "semi")


def _verify_pairs(
    pairs: DataFrame, node_shingles: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Keep the (`node`, `other`) pairs whose exact Jaccard similarity meets the threshold."""
    left, right = F.col("shingles"), F.col("theirs")
    overlap = F.size(F.array_intersect(left, right)).cast("bigint")
    min_percent = settings.min_percent
    total_size = F.size(left).cast("bigint") + F.size(right)
    joined = pairs.join(node_shingles, "node").join(
        node_shingles.toDF("other", "theirs"), "other"
    )
    return joined.filter(
        (100 + min_percent) * overlap >= min_percent * total_size
    ).select(*pairs.columns)


def _prefix_filter_pairs(
    node_shingles: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Generate candidate (`node`, `other`) pairs that cover every edge between different labels.

    With shingles sorted by ascending frequency, the overlap of two sets is bounded by the length of
    each suffix starting at their first common shingle. This gives a maximum size (`reach`) for a
    set matched on that shingle, and rules out any match on a set's most frequent shingles.
    """
    min_percent = settings.min_percent
    tokens = materialize_and_clean_shuffle(node_shingles, "undecided").select(
        "node",
        "label",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    frequencies = tokens.groupBy("shingle").agg(
        F.count("*").alias("frequency"),
        (F.min("label.node") < F.max("label.node")).alias("mixed"),
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("frequency"), "shingle"
    )
    prefixes = (
        tokens.join(
            materialize_and_clean_shuffle(
                frequencies.filter("frequency > 1"), "frequencies"
            ),
            "shingle",
        )
        .withColumn("left", F.row_number().over(frequency_window).cast("bigint"))
        .filter(f"mixed and 100 * left >= {min_percent}L * size")
        .withColumn(
            "reach", F.expr(f"left * {100 + min_percent} div {min_percent} - size")
        )
        .select("shingle", "node", "label", "size", "reach")
    )
    prefixes = materialize_and_clean_shuffle(prefixes, "prefixes")
    posting_stats = prefixes.groupBy("shingle").agg(
        F.max("label").alias("lead"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("widest"),
    )
    postings = prefixes.join(
        materialize_and_clean_shuffle(posting_stats, "lists"), "shingle"
    )
    # Materialize to force a new shuffle, so adaptive execution can split skewed posting lists.
    candidates = materialize_and_clean_shuffle(
        postings.filter("smallest <= reach and size <= widest"), "viable"
    )
    # A posting list's top-ranked label usually covers most of it, so keep it on one join side only.
    left_candidates = candidates.filter("label < lead").alias("these")
    join_condition = "these.label < those.label and these.size <= those.reach and those.size <= these.reach"
    pairs = left_candidates.join(candidates.alias("those"), "shingle").filter(
        join_condition
    )
    return pairs.select("these.node", F.col("those.node").alias("other")).distinct()


def _merge_linked_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, assuming nodes that share a `label` are connected."""
    label_pairs = edges.join(labels, "node").join(
        labels.toDF("other", "other_label"), "other"
    )
    label_pairs = (
        label_pairs.select("label", "other_label")
        .filter("label != other_label")
        .distinct()
    )
    label_edges = materialize_and_clean_shuffle(
        label_pairs.toDF("node", "other"), "label-links"
    )
    components = connected_components(
        label_edges.union(label_edges.select("other", "node"))
    )
    components = components.select(
        F.col("node").alias("label"), F.col("label").alias("component")
    )
    return labels.join(components, "label", "left").select(
        "node", F.coalesce("component", "label").alias("component")
    )
