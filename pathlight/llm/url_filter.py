"""Judge page addresses by rules and, where no rule fits, by a character language model.

The rules' own verdicts are the examples.  One variable-order Markov model is
counted over the characters of allowed addresses and one over those of blocked
ones, query and fragment included.  Each context is smoothed with the next shorter
one in proportion to how many different characters followed it, so well-known
contexts decide and rare ones defer.  An address scores the mean log-ratio of the two
models per character.

The score from which an address is allowed is calibrated on all examples by cross
validation: each part of them is scored by models that have not counted it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathlight.llm.text import lower_ascii, read
from pathlight.operators.ordered import position
from pathlight.session import checkpoint

#: Host, path prefix and verdict.  A rule holds for its host and all subdomains.
RULES: tuple[tuple[str, str, str], ...] = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

#: Characters of a model's longest string: four of context and the one that follows.
ORDER = 5
START, END = "\x02", "\x03"
CLASSES = ("allow", "block")
#: Parts of the examples for cross validation.
FOLDS = 3
#: Addresses that one task cuts into strings.
TASK_ADDRESSES = 10_000


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tail(url: Column) -> Column:
    """All that follows the host, with query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    listed = F.array(*[
        F.struct(F.lit(of).alias("of"), F.lit(f".{of}").alias("below"), F.lit(prefix).alias("prefix"), F.lit(of + prefix).alias("rule"), F.lit(verdict).alias("verdict"))
        for of, prefix, verdict in ordered
    ])
    fits = F.filter(listed, lambda r: ((host == r["of"]) | host.endswith(r["below"])) & path.startswith(r["prefix"]))
    return F.get(fits, 0)


def _strings(address: Column) -> Column:
    """For each character and for the end of an address, the ``ORDER`` characters that lead up to it."""
    chars = F.split(F.concat(F.lit(START * (ORDER - 1)), address, F.lit(END)), "")
    ends = F.sequence(F.lit(0), F.char_length(address))
    return F.transform(ends, lambda i: F.concat(*[F.get(chars, i + k) for k in range(ORDER)]))


def _log_ratios(strings: DataFrame, models: Sequence[str]) -> DataFrame:
    """``string`` and per model its ratio: log of the last character's probability among allowed addresses over that among blocked ones.

    ``strings`` holds every string to be scored with its counts for each model in both
    classes, as ``allow_<model>`` and ``block_<model>``, 0 where it never occurred.
    """
    counts = [f"{c}_{model}" for model in models for c in CLASSES]
    shorter = None
    for n in range(1, ORDER + 1):
        level = (
            strings.groupBy(F.substring("string", ORDER - n + 1, n).alias("string"))
            .agg(*[F.sum(c).alias(c) for c in counts])
        )
        context = Window.partitionBy(F.substring("string", 1, n - 1))
        level = level.select(
            "string", *counts,
            *[F.sum(c).over(context).alias(f"{c}_seen") for c in counts],
            *[F.sum((F.col(c) > 0).cast("int")).over(context).alias(f"{c}_kinds") for c in counts],
            F.count("*").over(context).alias("known"),
        )
        if shorter is None:
            level = level.withColumns({f"{c}_back": 1 / F.col("known") for c in counts})
        else:
            level = level.withColumn("tail", F.substring("string", 2, n - 1)).join(
                shorter.select(F.col("string").alias("tail"), *[F.col(f"{c}_p").alias(f"{c}_back") for c in counts]), "tail"
            )
        # One more kind than seen keeps the back-off alive in contexts that a class never had.
        shorter = level.select(
            "string",
            *[
                ((F.col(c) + (F.col(f"{c}_kinds") + 1) * F.col(f"{c}_back")) / (F.col(f"{c}_seen") + F.col(f"{c}_kinds") + 1)).alias(f"{c}_p")
                for c in counts
            ],
        )
    return shorter.select("string", *[F.log(F.col(f"allow_{model}_p") / F.col(f"block_{model}_p")).alias(model) for model in models])


def _threshold(scored: DataFrame, step: float = 0.01, reach: int = 1000) -> float | None:
    """The score that best splits the two classes, each weighing the same; None without both classes.

    It lies in the middle of a gap between scores, the widest one if several are as good.
    Scores fall into at most ``2 * reach + 1`` bins, whatever the number of rows.
    """
    bins = (
        scored.groupBy(F.greatest(F.lit(-reach), F.least(F.lit(reach), F.floor(F.col("score") / step))).alias("bin"))
        .agg(*[F.sum((F.col("label") == c).cast("long")).alias(c) for c in CLASSES])
        .orderBy("bin").collect()
    )
    allowed, blocked = (sum(b[c] for b in bins) for c in CLASSES)
    if not allowed or not blocked:
        return None
    best, below_allowed, below_blocked, last = (0.0, 0.0, 0.0), 0, 0, -reach - 1
    for b in bins:
        right = 1 - below_allowed / allowed + below_blocked / blocked
        best = max(best, (right, b["bin"] - last, (b["bin"] + last + 1) / 2 * step))
        below_allowed, below_blocked, last = below_allowed + b["allow"], below_blocked + b["block"], b["bin"]
    return best[2]


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """A verdict for every page: ``page_id, host, path, rule, verdict, score``.

    ``pages`` needs ``page_id`` and ``url``.  ``score`` is null where a rule decides.
    An address without ``://`` has neither host nor path, and the models read it as it
    is; a null one counts as empty.  Without examples of both verdicts the models cannot
    compare, and pages without a rule are allowed.  Repeated rows each get their
    verdict; an empty table gives no rows.
    """
    url = F.col("url")
    whole = F.when(F.contains(url, F.lit("://")), F.concat(url_host(url), url_tail(url))).otherwise(F.coalesce(url, F.lit("")))
    fields = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), whole.alias("address"))
    judged = fields.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))

    addresses = checkpoint(judged.groupBy("address", F.col("fit.verdict").alias("label")).agg(F.count("*").alias("pages")))
    # Every part holds its share of both classes, however few examples there are.
    examples = position(addresses.where("label is not null").withColumn("turn", F.xxhash64("address")), ["label"], [("turn", False)], "address", "place")
    parted = examples.select("address", "label", "pages", (F.col("place") % FOLDS).alias("fold")).unionByName(
        addresses.where("label is null"), allowMissingColumns=True
    )
    pieces = parted.repartition(addresses.count() // TASK_ADDRESSES + 1).withColumn("string", F.explode(_strings(F.col("address"))))
    # One model for each part, which has not counted that part, and one that has counted all.
    models = [str(fold) for fold in range(FOLDS)] + ["all"]
    counted = lambda c, model: F.sum(F.when((F.col("label") == c) & (F.col("fold").cast("string") != model), F.col("pages")).otherwise(0))
    counts = checkpoint(pieces.groupBy("string").agg(*[counted(c, model).alias(f"{c}_{model}") for c in CLASSES for model in models]))
    ratio = F.coalesce(*[F.when(F.col("fold").cast("string") == model, F.col(model)) for model in models], F.col("all"))
    scored = checkpoint(
        pieces.select("address", "label", "fold", "string").join(_log_ratios(counts, models), "string")
        .groupBy("address", "label").agg(F.avg(ratio).alias("score"))
    )
    model = scored.where("label is null").select("address", "score")
    kinds = {r["label"]: r["count"] for r in addresses.where("label is not null").groupBy("label").count().collect()}
    if len(kinds) < len(CLASSES):
        by_model = F.lit("allow")
    else:
        # A single example has nothing to be held against; there both models count alike.
        least = 0.0 if min(kinds.values()) == 1 else _threshold(scored.where("label is not null"))
        by_model = F.when(F.col("score") >= least, "allow").otherwise("block")
    return (
        # Pages with a rule get keys of their own, so that they spread and find nothing.
        judged.withColumn("address", F.when(F.col("fit").isNull(), F.col("address")).otherwise(F.concat(F.lit(END), "page_id")))
        .join(model, "address", "left")
        .select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", by_model).alias("verdict"), "score")
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts for all of ``pages``."""
    return judge_urls(read(spark, folder, "pages"))
