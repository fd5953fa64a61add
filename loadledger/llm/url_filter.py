"""Filtering URLs by rules and, where no rule fits, by the ratio of two character language models.

One Markov model is trained on accepted URLs and one on rejected ones. Each predicts a character from as many of the
preceding ones as it has seen together, blending all context lengths by Witten-Bell smoothing. Under such a model the
log-likelihood of a URL is a sum of one term for each of its short substrings, so the difference of the two models is a
single table of substring weights, and scoring is a join and a sum. Everything is built-in functions.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    exp,
    explode,
    expr,
    left,
    lit,
    log,
    md5,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    substring,
    translate,
    unhex,
    var_pop,
    when,
    xxhash64,
)

from loadledger.llm.columns import lower_ascii, null_as_empty, get_unused_column_name
from loadledger.operators.keyed import join_lookup
from loadledger.scratch import checkpoint

ALLOW, BLOCK = "allow", "block"
START, END = "\x02", "\x03"
ALPHABET_SIZE = 0x110000
# Weights of this many substrings are broadcast. No other substring is frequent enough to overload a task.
COMMON_SUBSTRINGS = 1 << 17
CALIBRATION_SAMPLE_MODULUS = 5
MIN_VARIANCE = 1e-4


def extract_host(url: Column | str) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A to Z lower-cased. Empty without a `://`."""
    return lower_ascii(regexp_extract(null_as_empty(url), "://([^/?#]*)", 1))


def extract_path(url: Column | str) -> Column:
    """What follows the host up to `?`, `#` or the end. Empty without a `://`."""
    return regexp_extract(null_as_empty(url), "://[^/?#]*([^?#]*)", 1)


def apply_rules(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add each `url`'s `host` and `path`, the longest `rule` that fits and its `verdict`, or nulls if none does.

    `rules` maps texts like `example.org/en/` to `ALLOW` or `BLOCK`. A rule fits its host and all subdomains, where the
    URL's path starts with the rule's. Of equally long rules the first wins.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"A rule must say {ALLOW!r} or {BLOCK!r}")
    ordered = sorted(rules, key=len, reverse=True)
    nothing = lit(None).cast("string")
    fitting = coalesce(
        *[when(_matches_rule(rule), lit(rule)) for rule in ordered], nothing
    )
    verdict = coalesce(
        *[when(col("rule") == rule, lit(rules[rule])) for rule in ordered], nothing
    )
    parsed = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    return parsed.withColumn("rule", fitting).withColumn("verdict", verdict)


def _matches_rule(rule: str) -> Column:
    host, slash, path = rule.partition("/")
    return concat(lit("."), "host").endswith(f".{host.lower()}") & col(
        "path"
    ).startswith(slash + path)


@dataclass(frozen=True)
class UrlModel:
    """The weights of `common` and `rare` substrings, and the line that turns a mean weight into log odds."""

    common: DataFrame
    rare: DataFrame
    order: int
    midpoint: float = 0.0
    slope: float = 1.0

    def score(self, pages: DataFrame) -> DataFrame:
        """Add the `log_ratio` and the calibrated `block_probability` of each `url`. Null counts as the empty URL.

        The ratio is the rejected model's natural log-likelihood minus the accepted model's, divided by the number of
        characters predicted, of which the URL's end is one.
        """
        key = get_unused_column_name(pages, "url_key")
        urls = pages.select(null_as_empty("url").alias("url")).distinct()
        substrings = _explode_substrings(
            urls.withColumn(key, _hash_url("url")), self.order
        )
        found = substrings.join(broadcast(self.common), "substring")
        others = substrings.join(broadcast(self.common), "substring", "left_anti").join(
            self.rare, "substring"
        )
        totals = (
            found.unionByName(others)
            .groupBy(key)
            .agg(F.sum("weight").alias("log_ratio"))
        )
        scored = join_lookup(
            pages.drop("log_ratio").withColumn(key, _hash_url("url")),
            totals,
            key,
            "left",
        ).drop(key)
        ratio = coalesce("log_ratio", lit(0.0)) / (F.length(null_as_empty("url")) + 1)
        probability = 1 / (1 + exp(self.slope * (self.midpoint - ratio)))
        return scored.withColumns(
            {"log_ratio": ratio, "block_probability": probability}
        )


def train(examples: DataFrame, order: int = 4) -> UrlModel:
    """Learn from all distinct pairs of `url` and `verdict`, with contexts of up to `order` characters.

    A fifth of the URLs, chosen by hash, are kept out of the counts and calibrate the ratio instead: two normal
    distributions of equal variance and equal prior are fitted to their ratios. If they lack one of the verdicts, the
    ratio itself serves as the log odds. If all examples lack one, there is nothing to compare, and every URL gets 0.5.
    """
    judged = examples.filter(col("verdict").isin(ALLOW, BLOCK))
    judged = checkpoint(
        judged.select(null_as_empty("url").alias("url"), "verdict").distinct()
    )
    calibrates = pmod(xxhash64("url"), lit(CALIBRATION_SAMPLE_MODULUS)) == 0
    weights = checkpoint(
        _weights(_count_substrings(judged.filter(~calibrates), order), order)
    )
    common = checkpoint(
        weights.orderBy(desc("count"), "substring")
        .limit(COMMON_SUBSTRINGS)
        .drop("count")
    )
    model = UrlModel(
        common,
        weights.drop("count").join(broadcast(common), "substring", "left_anti"),
        order,
    )
    if judged.filter(~calibrates).select("verdict").distinct().count() < 2:
        return replace(model, slope=0.0)
    return _calibrate(model, judged.filter(calibrates))


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel | None = None,
    block_above: float = 0.5,
) -> DataFrame:
    """Add the columns of `apply_rules` and `UrlModel.score`. Where no rule fits, the model gives the `verdict`.

    Without a model, one is trained on the pages that the rules decide. Every row is returned, repeated or not. A null
    URL is judged as the empty one, and a probability of exactly `block_above` is allowed.
    """
    ruled = apply_rules(pages, rules)
    scored = (model or train(ruled)).score(ruled)
    predicted = when(col("block_probability") > block_above, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", predicted))


def _hash_url(url: str) -> Column:
    return unhex(md5(null_as_empty(url)))


def _explode_substrings(urls: DataFrame, order: int) -> DataFrame:
    """In place of `url`, each `substring` of up to order + 1 characters, and whether its last one `is_predicted`.

    The URL is framed by start marks, which are only ever context, and an end mark. The empty substring is there once
    per predicted character, as its shortest context.
    """
    framed = concat(
        lit(START * (order + 1)),
        translate("url", START + END, "\ufffd\ufffd"),
        lit(END),
    )
    # One scan by a pattern stays linear in the URL's length, which taking a substring at each position would not.
    windows = regexp_extract_all(framed, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    others = [name for name in urls.columns if name != "url"]
    is_predicted = col("position") > 0
    lengths = sequence(when(is_predicted, 0).otherwise(1), lit(order + 1))
    return (
        urls.select(*others, posexplode(windows).alias("position", "window"))
        .withColumn("length", explode(lengths))
        .select(
            *others,
            right("window", "length").alias("substring"),
            is_predicted.alias("is_predicted"),
        )
    )


def _count_substrings(examples: DataFrame, order: int) -> DataFrame:
    """Per verdict, each substring's count, and how many characters and how many kinds of them follow its `context`."""
    seen = _explode_substrings(examples, order).filter(
        "is_predicted AND substring != ''"
    )
    counts = seen.groupBy("substring").agg(
        *[
            count_if(col("verdict") == verdict).alias(f"{verdict}_count")
            for verdict in (ALLOW, BLOCK)
        ]
    )
    counts = counts.withColumn("context", left("substring", F.length("substring") - 1))
    # A context has at most one row per character of the alphabet.
    context = Window.partitionBy("context")
    for verdict in (ALLOW, BLOCK):
        count = col(f"{verdict}_count")
        counts = counts.withColumns(
            {
                f"{verdict}_total": F.sum(count).over(context),
                f"{verdict}_kinds": count_if(count > 0).over(context),
            }
        )
    return checkpoint(counts)


def _with_lower_orders(counts: DataFrame, order: int) -> DataFrame:
    """Add, per verdict, the smoothed probability of the substring's last character after a context shorter by one."""
    length = F.length("substring")
    lower = [f"{verdict}_lower" for verdict in (ALLOW, BLOCK)]
    levels = [
        counts.filter(length == 1).withColumns(
            dict.fromkeys(lower, lit(1 / ALPHABET_SIZE))
        )
    ]
    for size in range(2, order + 2):
        smoothed = [
            _smoothed_probability(verdict).alias(name)
            for verdict, name in zip((ALLOW, BLOCK), lower)
        ]
        shorter = levels[-1].select(col("substring").alias("tail"), *smoothed)
        longer = counts.filter(length == size).withColumn(
            "tail", substring("substring", 2, size)
        )
        levels.append(longer.join(shorter, "tail").drop("tail"))
    return reduce(DataFrame.unionByName, levels)


def _smoothed_probability(verdict: str) -> Column:
    count, total, kinds, lower = (
        col(f"{verdict}_{name}") for name in ("count", "total", "kinds", "lower")
    )
    return when(total > 0, (count + kinds * lower) / (total + kinds)).otherwise(lower)


def _log_backoff_weight(verdict: str) -> Column:
    """The log of the share of probability that the context leaves to the next shorter one."""
    total = col(f"{verdict}_total")
    kinds = col(f"{verdict}_kinds")
    return when(total > 0, log(kinds / (total + kinds))).otherwise(0.0)


def _log_probability_gain(verdict: str) -> Column:
    """The log of how much likelier the last character is than if it had never followed this context."""
    return log(
        _smoothed_probability(verdict) / col(f"{verdict}_lower")
    ) - _log_backoff_weight(verdict)


def _weights(counts: DataFrame, order: int) -> DataFrame:
    """What each substring adds to the log ratio: its gain as a prediction, plus its escape as the next context."""
    gains = _with_lower_orders(counts, order).select(
        "substring",
        (_log_probability_gain(BLOCK) - _log_probability_gain(ALLOW)).alias("gain"),
        expr("allow_count + block_count AS count"),
    )
    escapes = counts.select(
        col("context").alias("substring"),
        (_log_backoff_weight(BLOCK) - _log_backoff_weight(ALLOW)).alias("escape"),
        expr("allow_total + block_total AS count"),
    )
    weight = coalesce(F.max("gain"), lit(0.0)) + coalesce(F.max("escape"), lit(0.0))
    parts = gains.unionByName(escapes, allowMissingColumns=True)
    return parts.groupBy("substring").agg(
        weight.alias("weight"), F.max("count").alias("count")
    )


def _calibrate(model: UrlModel, examples: DataFrame) -> UrlModel:
    fits = (
        model.score(examples)
        .groupBy("verdict")
        .agg(avg("log_ratio"), var_pop("log_ratio"))
        .collect()
    )
    means = {verdict: mean for verdict, mean, _ in fits}
    if len(means) < 2:
        return model
    variance = max(sum(variance for _, _, variance in fits) / 2, MIN_VARIANCE)
    gap = max(means[BLOCK] - means[ALLOW], 0.0)
    return replace(
        model, midpoint=(means[ALLOW] + means[BLOCK]) / 2, slope=gap / variance
    )
