"""Secrets in texts, told from copied examples by who owns the texts that hold them.

Candidates are found with regular expressions. How many distinct owners and repositories
hold the same value then separates placeholders, which everyone copies, from credentials
that only their owner has. All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsight.llm.blocks import written

# Each kind: its pattern, the group that holds the secret, and its least length.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "bare": (r"(?<![A-Za-z0-9+/_=-])(?=[a-zA-Z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])[A-Za-z0-9+/_=-]{20,}", 0, 20),
}
BASE = ("assign", "access", "hex")
# A value that more owners than this hold is taken for a copied example.
OWNERS = 2


def spans(text: Column, kind: str) -> Column:
    """Where ``kind`` occurs in ``text``: start, end, rank of the kind, and the secret's hash."""
    pattern, group, least = KINDS[kind]
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    step = lambda state, pair: F.struct(
        (state["at"] + F.length(pair["gap"]) + F.coalesce(F.length(pair["match"]), F.lit(0))).alias("at"),
        F.concat(state["starts"], F.array(state["at"] + F.length(pair["gap"]))).alias("starts"),
    )
    pairs = F.arrays_zip(between.alias("gap"), found.alias("match"))
    starts = F.aggregate(pairs, start, step, lambda state: state["starts"])
    secret = lambda match: F.regexp_extract(match, pattern, group)
    places = F.transform(
        F.arrays_zip(found.alias("match"), F.slice(starts, 1, F.size(found)).alias("start")),
        lambda x: F.struct(
            x["start"].alias("start"),
            F.lit(list(KINDS).index(kind)).alias("rank"),
            (x["start"] + F.length(x["match"])).alias("end"),
            F.length(secret(x["match"])).alias("size"),
            F.sha2(secret(x["match"]), 256).alias("value"),
        ),
    )
    none = F.array().cast("array<struct<start:int,rank:int,end:int,size:int,value:string>>")
    return F.when(text.rlike(pattern), F.filter(places, lambda x: x["size"] >= least)).otherwise(none)


def _listed(places: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    ordered = F.transform(F.array_sort(places), lambda x: F.concat_ws(":", F.get(names, x["rank"]), x["start"], x["end"]))
    return F.array_join(ordered, ",")


def find_secrets(docs: DataFrame, id_col="doc_id", text_col="text", owner_col="source", repository_col="lang") -> DataFrame:
    """Each document with the secrets in it.

    Returns the id, the number of spans of each kind, ``base_spans`` (assignments, access keys
    and hexadecimal strings), ``spans`` (also bare values that look random and few owners
    hold) and ``n_live`` (spans whose value at most ``OWNERS`` owners hold). Spans read
    kind:start:end in code points, end exclusive, by start.

    A missing text is empty. Missing owners count as one owner. Repeated rows each give a row
    and count once for their owner. No documents give no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
        F.concat(*[spans(text, kind) for kind in KINDS]).alias("found"),
    )
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "secrets")
    each = rows.select("row", "owner", "repository", F.explode("found").alias("span"))
    held = each.select(F.col("span.value").alias("value"), "owner", "repository").distinct()
    owners = held.groupBy("value", "owner").agg(F.count("*").alias("n")).groupBy("value").agg(
        F.count("*").alias("owners"), F.sum("n").alias("repositories")
    )
    live = each.withColumn("value", F.col("span.value")).join(owners.where(F.col("owners") <= OWNERS), "value")
    live = live.groupBy("row").agg(F.collect_list("span").alias("live"))
    is_base = lambda x: x["rank"] < len(BASE)
    base = F.filter("found", is_base)
    clear = lambda x: ~F.exists(base, lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
    live_spans = F.coalesce("live", F.filter("found", lambda x: F.lit(False)))
    added = F.filter(live_spans, lambda x: ~is_base(x) & clear(x))
    count = lambda k: F.size(F.filter("found", lambda x: x["rank"] == k)).cast("long")
    return rows.join(live, "row", "left").select(
        F.col("id").alias(id_col),
        *[count(k).alias(f"n_{kind}") for k, kind in enumerate(BASE)],
        _listed(base).alias("base_spans"),
        _listed(F.concat(base, added)).alias("spans"),
        F.size(live_spans).cast("long").alias("n_live"),
    )
