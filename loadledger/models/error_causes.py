"""Cluster error messages by likely root cause, using only the ledger.

Each message is normalized to a *template*: its error codes and words, with values, object names and stack frames
removed. Two templates are linked if they have the same codes, if they have no codes and similar words, or if they
repeatedly co-occur in the same step, batch and hour without conflicting codes. Co-occurrence can link messages that
share no words. Links use the cosine similarity of TF-IDF vectors, and each connected component is one cause.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    concat_ws,
    count,
    floor,
    isnotnull,
    least,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    sqrt,
    struct,
    transform,
    trim,
    unix_seconds,
    when,
    xxhash64,
)

from loadledger.operators import graph
from loadledger.operators.keyed import greatest_per_key, join_lookup, union_all
from loadledger.scratch import Scratch, checkpoint

STACK_FRAME_PATTERN = r'(?mi)^[ \t]+(at |file ").*$'
QUOTED_TEXT_PATTERN = r"""(?<!\w)('[^'\n]*'|"[^"\n]*"|`[^`\n]*`)"""
OBJECT_NAME_PATTERN = (
    r"(?i)(?<=\b(?:column|field|feld|table) )(?!is |not |does |or )\S+"
)
# Codes like DIVIDE_BY_ZERO, ORA-00942 and HTTP 503.
ERROR_CODE_PATTERN = r"\b(?:[A-Z]+(?:_[A-Z]+)+|[A-Z]{2,}-\d{3,6}|(?i:http|status|code|errno|error|sqlstate)[ :=]+\d\w*)\b"
VALUE_LIKE_PATTERN = r"[0-9_/\\=]"

MIN_SIMILARITY = 0.6
# Two rare errors may co-occur once or twice by chance.
MIN_COOCCURRENCES = 3
# Scale upper bounds by this factor so that rounding errors can't prune a pair right at the similarity threshold.
ROUNDING_MARGIN = 1 + 1e-9


def normalize_message(message: Column | str) -> Column:
    """Normalize a full message to a struct of its sorted `codes` and remaining `words`, both lowercase strings."""
    text = regexp_replace(
        regexp_replace(message, STACK_FRAME_PATTERN, " "), QUOTED_TEXT_PATTERN, " "
    )
    text = regexp_replace(regexp_replace(text, r"\s+", " "), OBJECT_NAME_PATTERN, " ")
    codes = transform(
        regexp_extract_all(text, lit(ERROR_CODE_PATTERN), 0),
        lambda code: regexp_replace(code, r"\W+", "_"),
    )
    tokens = F.filter(
        split(regexp_replace(text, ERROR_CODE_PATTERN, " "), " "),
        lambda token: ~token.rlike(VALUE_LIKE_PATTERN),
    )
    return struct(
        lower(array_join(array_sort(array_distinct(codes)), " ")).alias("codes"),
        lower(trim(regexp_replace(array_join(tokens, " "), r"\P{L}+", " "))).alias(
            "words"
        ),
    )


def cluster_errors(ledger: DataFrame) -> DataFrame:
    """Return each distinct error message with its `cause` (the cluster's most frequent template) and cluster size."""
    context_key = xxhash64(
        "notebook_name", "batch_no", floor(unix_seconds("update_ts") / 3600)
    )
    has_context = isnotnull("batch_no") | isnotnull("update_ts")
    occurrences = checkpoint(
        ledger.filter(isnotnull("error_message"))
        .groupBy("error_message", when(has_context, context_key).alias("occasion"))
        .agg(count("*").alias("rows"), F.max("update_ts").alias("seen_at"))
        .withColumn("wording", normalize_message("error_message"))
        .withColumn("node", xxhash64("wording"))
    )
    templates = checkpoint(
        occurrences.groupBy("node", "wording").agg(F.sum("rows").alias("rows"))
    )
    with Scratch(ledger.sparkSession) as scratch:
        clusters = _cluster_templates(
            scratch.stage(_build_weighted_features(occurrences, templates)),
            templates,
            scratch,
        )

    members = templates.join(clusters, "node", "left").withColumn(
        "family", coalesce("component", "node")
    )
    label = trim(concat_ws(" ", "wording.codes", "wording.words"))
    cluster_labels = members.groupBy("family").agg(
        F.max(struct("rows", label.alias("name")))["name"].alias("cause")
    )
    messages = occurrences.groupBy("error_message", "node").agg(
        F.sum("rows").alias("occurrence_count"),
        F.max("seen_at").alias("last_occurrence"),
    )
    labeled_messages = join_lookup(
        messages, join_lookup(members, cluster_labels, "family"), "node"
    ).select("error_message", "cause", "occurrence_count", "last_occurrence")
    cluster_sizes = labeled_messages.groupBy("cause").agg(
        count("*").alias("cause_messages"),
        F.sum("occurrence_count").alias("cause_occurrences"),
    )
    return join_lookup(labeled_messages, cluster_sizes, "cause")


def _build_weighted_features(occurrences: DataFrame, templates: DataFrame) -> DataFrame:
    """Build the code, word and co-occurrence features of each template.

    Each feature has a squared IDF `weight` and a `leader`, the most frequent template with that feature.
    """
    features = union_all(
        [
            templates.selectExpr("node", "'codes' AS kind", "wording.codes AS feature"),
            templates.selectExpr(
                "node",
                "'words' AS kind",
                "explode(split(wording.words, ' ')) AS feature",
            ),
            occurrences.selectExpr(
                "node", "'occasions' AS kind", "string(occasion) AS feature"
            ),
        ]
    )
    features = join_lookup(
        features.filter("feature != ''").distinct(),
        templates.select("node", "rows"),
        "node",
    )
    feature_stats = features.groupBy("kind", "feature").agg(
        F.pow(log1p(templates.count() / count("*")), 2).alias("weight"),
        F.max(struct("rows", "node"))["node"].alias("leader"),
    )
    return join_lookup(features.drop("rows"), feature_stats, ["kind", "feature"])


def _cluster_templates(
    features: DataFrame, templates: DataFrame, scratch: Scratch
) -> DataFrame:
    """Assign a `component` to each template that is similar to another. The result matches an all-pairs comparison.

    The first pass compares each template with the leaders of its features, which connects most of any large cluster.
    The second compares templates outside a feature's largest cluster with the other templates that have that feature,
    so no edge between two clusters is missed.
    """
    leader_pairs = (
        features.filter("node != leader")
        .select("node", "kind", col("leader").alias("other"))
        .distinct()
    )
    clusters = graph.connected_components(
        _filter_similar_pairs(leader_pairs, features, templates)
    )

    prefix_features = join_lookup(
        _select_prefix_features(features, templates), clusters, "node", "left"
    )
    prefix_features = scratch.stage(
        prefix_features.withColumn("component", coalesce("component", "node"))
    )
    new_edges, new_edge_count = scratch.stage_counted(
        _filter_similar_pairs(
            _find_unconnected_pairs(prefix_features, scratch), features, templates
        )
    )
    known_edges = clusters.selectExpr("node AS src", "component AS dst")
    return (
        graph.connected_components(known_edges.unionByName(new_edges))
        if new_edge_count
        else clusters
    )


def _select_prefix_features(features: DataFrame, templates: DataFrame) -> DataFrame:
    """Apply prefix filtering: keep the features that could be the rarest one shared with a similar template.

    Such a pair can only share features that are at least as common, whose weights sum to `reach`, and a similarity of
    t requires at least t squared of either template's total weight. Codes are excluded because all templates with the
    same codes already match their leader.
    """
    flagged = join_lookup(
        features,
        templates.selectExpr("node", "wording.codes != '' AS is_coded"),
        "node",
    )
    eligible = flagged.filter("kind = 'occasions' OR kind = 'words' AND NOT is_coded")
    # Aggregate features of equal weight into one row to keep the window small, even for a very frequent error.
    group_keys = ["node", "kind", "weight"]
    weight_sum = F.sum(col("weight") * col("count"))
    weight_counts = eligible.groupBy(group_keys).count()
    template_window = Window.partitionBy("node", "kind")
    bounds = weight_counts.withColumns(
        {
            "length": sqrt(weight_sum.over(template_window)),
            "reach": weight_sum.over(template_window.orderBy("weight"))
            * ROUNDING_MARGIN,
            "most_shared": F.sum("count").over(template_window.orderBy("weight")),
        }
    )
    has_min_weight = col("reach") >= F.pow(MIN_SIMILARITY * col("length"), 2)
    has_min_overlap = (col("kind") == "words") | (
        col("most_shared") >= MIN_COOCCURRENCES
    )
    return join_lookup(
        eligible,
        bounds.filter(has_min_weight & has_min_overlap).select(
            *group_keys, "length", "reach"
        ),
        group_keys,
    )


def _find_unconnected_pairs(prefix_features: DataFrame, scratch: Scratch) -> DataFrame:
    """Find template pairs in different components that share a feature and could be similar, smaller norm first."""
    feature_keys = ["kind", "feature"]
    largest_components = greatest_per_key(
        prefix_features.groupBy(*feature_keys, "component").count(),
        feature_keys,
        ["count", "component"],
    )
    outside_largest = join_lookup(
        prefix_features, largest_components, [*feature_keys, "component"], "left_anti"
    )
    # Templates with codes are paired only with those without; templates without codes are paired with both.
    probes = outside_largest.selectExpr(
        "*", "explode(if(is_coded, array(false), array(false, true))) AS meets_coded"
    )
    node_attrs = struct("length", "node", "component", "reach")
    joined = graph.join_paths_salted(
        prefix_features.select(
            xxhash64(*feature_keys, "is_coded").alias("via"),
            col("node").alias("src"),
            node_attrs.alias("a"),
        ),
        probes.select(
            xxhash64(*feature_keys, "meets_coded").alias("via"),
            "kind",
            node_attrs.alias("b"),
        ),
        scratch,
    )
    may_be_similar = least("a.reach", "b.reach") >= MIN_SIMILARITY * col(
        "a.length"
    ) * col("b.length")
    pairs = joined.filter((col("a.component") != col("b.component")) & may_be_similar)
    return pairs.selectExpr(
        "least(a, b).node AS node", "kind", "greatest(a, b).node AS other"
    ).distinct()


def _filter_similar_pairs(
    candidates: DataFrame, features: DataFrame, templates: DataFrame
) -> DataFrame:
    """Return an edge for each candidate pair (`node`, `other`) whose features of the given `kind` are similar."""
    other_features = features.select(col("node").alias("other"), "kind", "feature")
    shared_features = join_lookup(
        features.join(candidates, ["node", "kind"]),
        other_features,
        other_features.columns,
        "left_semi",
    )
    pairs = shared_features.groupBy("node", "other", "kind").agg(
        F.sum("weight").alias("product"), count("*").alias("shared")
    )
    norms = (
        features.groupBy("node", "kind")
        .agg(sqrt(F.sum("weight")).alias("length"))
        .join(templates, "node")
    )
    for side in ("node", "other"):
        node_attrs = struct("length", "wording.codes").alias(f"{side}_has")
        pairs = join_lookup(
            pairs,
            norms.select(col("node").alias(side), "kind", node_attrs),
            [side, "kind"],
        )
    is_similar = col("product") >= MIN_SIMILARITY * col("node_has.length") * col(
        "other_has.length"
    )
    has_no_codes = col("node_has.codes") == "", col("other_has.codes") == ""
    is_eligible = (
        when(col("kind") == "words", has_no_codes[0] & has_no_codes[1])
        .when(
            col("kind") == "occasions",
            (has_no_codes[0] | has_no_codes[1]) & (col("shared") >= MIN_COOCCURRENCES),
        )
        .otherwise(True)
    )
    return pairs.filter(is_similar & is_eligible).selectExpr(
        "node AS src", "other AS dst"
    )
