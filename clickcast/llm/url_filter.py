"""Judges URLs by rules and, where none fits, by the ratio of two character language models.

One Markov model is counted from the allowed URLs and one from the blocked. Each predicts a character from the longest
preceding contexts that it has seen often enough, with Witten-Bell smoothing towards the shorter ones. A URL's evidence
is the difference of its two log-likelihoods divided by its length, and a logistic curve, fitted on URLs that were held
out of the counts, turns that into a probability. Executors run only built-in functions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    md5,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from clickcast.distributed.workspace import stage
from clickcast.llm.fitting import fit_logistic
from clickcast.llm.frames import attach, columns_except, text_or_empty

ALLOW, BLOCK = "allow", "block"

_START, _END = "\x02", "\x03"
_UNSEEN_CHARACTER_PROBABILITY = 1 / 256
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_CALIBRATION_FOLDS = 5
_CALIBRATION_RIDGE = 1.0


class Rule(NamedTuple):
    """A verdict for a host and its subdomains, where the URL's path starts with ``path``."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class UrlModel:
    """Both models' counts of character ``grams`` and of their ``contexts``, and the logistic curve."""

    grams: DataFrame
    contexts: DataFrame
    order: int
    min_support: int
    slope: float = 1.0
    intercept: float = 0.0


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    url_col: str = "url",
    block_above: float = 0.5,
) -> DataFrame:
    """Gives every row a ``verdict``: its rule's, or else that of models learned from all rows that have a rule.

    Adds the columns of ``apply_rules`` and ``score_urls``, replacing any of the same names. A null URL is judged as the
    empty one, a URL of any length is read whole, repeated rows count each time, and an empty table gives no rows.
    Unless the rules give examples of both verdicts, every probability is a half and the models block nothing.
    """
    ruled = apply_rules(pages, rules, url_col)
    scored = score_urls(ruled, fit_url_model(ruled, url_col), url_col)
    by_model = when(col("block_probability") > block_above, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", by_model))


def apply_rules(
    pages: DataFrame, rules: Sequence[Rule], url_col: str = "url"
) -> DataFrame:
    """Adds ``host``, ``path``, and the ``rule`` that fits and its ``verdict``, which are null if none does.

    The host follows the first ``://`` and has A-Z lower-cased; without that mark, host and path are empty. The longest
    rule wins, then that with the longer host, then one that blocks.
    """
    url = text_or_empty(url_col)
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed = pages.withColumns(
        {"host": host, "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)}
    )
    outcomes = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            array(lit(rule.host + rule.path), lit(rule.verdict)),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                -len(rule.host),
                rule.verdict != BLOCK,
            ),
        )
    ]
    outcome = coalesce(*outcomes, lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": outcome[0], "verdict": outcome[1]})


def fit_url_model(
    examples: DataFrame, url_col: str = "url", order: int = 5, min_support: int = 3
) -> UrlModel:
    """Counts both models from all rows whose ``verdict`` is allow or block.

    A context has up to ``order`` characters, and a model uses it if it has seen it ``min_support`` times.
    """
    shapes = stage(
        examples.filter(col("verdict").isin(ALLOW, BLOCK))
        .groupBy(_normalize_url(url_col).alias("shape"))
        .agg(
            *[
                count_if(col("verdict") == verdict).alias(verdict)
                for verdict in (ALLOW, BLOCK)
            ]
        ),
        "url-examples",
    )
    held_out = xxhash64("shape") % _CALIBRATION_FOLDS == 0
    trial = _with_log_ratios(
        shapes.filter(held_out), _count(shapes.filter(~held_out), order, min_support)
    )
    # A ratio is a mean of logarithms of smoothed probabilities, so it has few values at this precision.
    bins = (
        trial.groupBy(F.round("log_ratio", 2)).agg(F.sum(ALLOW), F.sum(BLOCK)).collect()
    )
    ratios, *totals = np.array(sorted(bins), np.float64).reshape(-1, 3).T
    model = _count(shapes, order, min_support)
    if all(total.any() for total in totals):
        labels = np.repeat([0, 1], len(ratios))
        slope, intercept = fit_logistic(
            np.tile(ratios, 2)[:, None],
            labels,
            np.concatenate(totals),
            _CALIBRATION_RIDGE,
        )
        return replace(model, slope=float(slope), intercept=float(intercept))
    return (
        model
        if all(shapes.agg(F.sum(ALLOW), F.sum(BLOCK)).first())
        else replace(model, slope=0.0)
    )


def score_urls(pages: DataFrame, model: UrlModel, url_col: str = "url") -> DataFrame:
    """Adds ``log_ratio``, by how much the blocked URLs' model is likelier per character, and ``block_probability``."""
    rows = pages.select(
        struct(*columns_except(pages, ["log_ratio", "block_probability"])).alias("row"),
        _normalize_url(url_col).alias("shape"),
    )
    ratios = stage(
        _with_log_ratios(stage(rows.select("shape").distinct(), "url-shapes"), model),
        "url-ratios",
    )
    probability = 1 / (1 + exp(-model.slope * col("log_ratio") - model.intercept))
    # Both sides are plain scans, so adaptive execution can split the rows of a very frequent URL.
    return rows.join(ratios, "shape").select(
        "row.*", "log_ratio", probability.alias("block_probability")
    )


def _normalize_url(url_col: str) -> Column:
    """What the models read: the URL with A-Z lower-cased and all digits alike, as most are serial numbers."""
    return translate(
        text_or_empty(url_col),
        string.ascii_uppercase + string.digits,
        string.ascii_lowercase + "0" * 10,
    )


def _longest_ngrams(order: int) -> Column:
    """Each character of ``shape``, and then its end, with the ``order`` characters before it."""
    padded = concat(lit(_START * order), "shape", lit(_END))
    return explode(regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}})).")))


def _explode_ngram_orders(rows: DataFrame, order: int) -> DataFrame:
    """A row for each ending of ``longest``: the ``gram``, its ``context`` and that one's length, the ``depth``."""
    return rows.withColumn("depth", explode(sequence(lit(0), lit(order)))).withColumns(
        {
            "gram": expr("right(longest, depth + 1)"),
            "context": expr("left(right(longest, depth + 1), depth)"),
        }
    )


def _count(shapes: DataFrame, order: int, min_support: int) -> UrlModel:
    sums = [F.sum(verdict).alias(verdict) for verdict in (ALLOW, BLOCK)]
    longest = (
        shapes.withColumn("longest", _longest_ngrams(order))
        .groupBy("longest")
        .agg(*sums)
    )
    grams = stage(
        _explode_ngram_orders(longest, order).groupBy("context", "gram").agg(*sums),
        "url-grams",
    )
    contexts = grams.groupBy("context").agg(
        *[F.sum(verdict).alias(f"{verdict}_total") for verdict in (ALLOW, BLOCK)],
        *[
            count_if(col(verdict) > 0).alias(f"{verdict}_kinds")
            for verdict in (ALLOW, BLOCK)
        ],
    )
    supported = greatest(f"{ALLOW}_total", f"{BLOCK}_total") >= min_support
    return UrlModel(
        grams.drop("context"), contexts.filter(supported), order, min_support
    )


def _with_log_ratios(shapes: DataFrame, model: UrlModel) -> DataFrame:
    """Adds ``log_ratio`` to rows that are unique by ``shape``. Each distinct gram is worked out once."""

    def probability(verdict: str) -> Column:
        def interpolate(shorter: Column, level: Column) -> Column:
            total = level[f"{verdict}_total"]
            kinds = level[f"{verdict}_kinds"]
            longer = (coalesce(level[verdict], lit(0)) + kinds * shorter) / (
                total + kinds
            )
            return when(total >= max(model.min_support, 1), longer).otherwise(shorter)

        return aggregate("levels", lit(_UNSEEN_CHARACTER_PROBABILITY), interpolate)

    characters = shapes.withColumn("longest", _longest_ngrams(model.order))
    levels = _explode_ngram_orders(characters.select("longest").distinct(), model.order)
    levels = attach(
        attach(levels, model.contexts, ["context"], "longest"),
        model.grams,
        ["gram"],
        "longest",
    )
    counts = [name for name in levels.columns if name.startswith((ALLOW, BLOCK))]
    by_gram = (
        levels.groupBy("longest")
        .agg(sort_array(collect_list(struct("depth", *counts))).alias("levels"))
        .select(
            "longest", log(probability(BLOCK) / probability(ALLOW)).alias("log_ratio")
        )
    )
    # A digest stands in for the URL, which would otherwise be copied once for each of its characters.
    named = shapes.withColumn("digest", unhex(md5("shape")))
    characters = named.select("digest", _longest_ngrams(model.order).alias("longest"))
    ratios = attach(characters, by_gram, ["longest"], "digest")
    return named.join(
        ratios.groupBy("digest").agg(avg("log_ratio").alias("log_ratio")), "digest"
    ).drop("digest")
