"""Finds credentials in texts, and links their parts where they stand close together.

Everything is a column expression, so the scan runs inside the JVM and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRONG = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Too common to report alone: a bare 40-character key, and a host or address that could be where it is used.
WEAK = {
    "key": r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    "endpoint": r"""(?i:https?://[^\s"'<>]+)|(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9.])""",
}
KINDS = [*STRONG, *WEAK]
SCOPE = 256
SPANS = "array<struct<start:int,kind:int,end:int>>"
MASK = "[SECRET]"
#: Lists are worked off in slices of this many entries: appending to an array copies it, so one long pass would take time
#: by the square of its length.
SLICE = 256
FAR = 1 << 30


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed a single time, however often and in whatever loops it is read."""
    return F.transform(F.array(value), use)[0]


def _slices(items: Column) -> Column:
    last = lambda items: F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / SLICE).cast("int")
    return _once(items, lambda items: F.transform(F.sequence(F.lit(0), last(items)), lambda i: F.slice(items, i * SLICE + 1, SLICE)))


def _running(items: Column, start: int, step) -> Column:
    """The number ``step(number so far, item)`` after each item, the first from ``start``."""
    grow = lambda done, n: F.concat(done, F.array(n.cast("int")))
    last = lambda done: F.element_at(done, -1)
    begins = lambda slices: F.aggregate(slices, F.array(F.lit(start)), lambda done, own: grow(done, F.aggregate(
        own, last(done), lambda n, item: step(n, item).cast("int"))), lambda done: F.slice(done, 1, F.size(done) - 1))
    after = lambda own, begin: F.aggregate(own, F.array(begin), lambda done, item: grow(done, step(last(done), item)),
                                           lambda done: F.slice(done, 2, F.size(own)))
    return _once(_slices(items), lambda slices: F.flatten(F.zip_with(slices, begins(slices), after)))


def _spans(text: Column, found: Column, pattern: str, kind: int, group: int, least: int) -> Column:
    """Positions of the matches ``found``: what lies between them, cut at the pattern, tells where each starts."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    sizes = F.zip_with(F.split(text, pattern, -1), found, lambda gap, hit: F.length(gap) + F.coalesce(F.length(hit), F.lit(0)))
    ends = _running(sizes, 0, lambda at, size: at + size)
    long = F.filter(F.arrays_zip(ends.alias("end"), found.alias("hit"), values.alias("value")), lambda s: F.length(s["value"]) >= least)
    spans = F.transform(long, lambda s: F.struct((s["end"] - F.length(s["hit"])).alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))
    return F.when(F.size(found) > 0, spans.cast(SPANS)).otherwise(F.array().cast(SPANS))


def _kind(span: Column, *kinds: str) -> Column:
    return span["kind"].isin([KINDS.index(k) for k in kinds])


def _nearest(spans: Column, *kinds: str) -> tuple[Column, Column]:
    """For each of the ordered spans: how far those of ``kinds`` up to it reach, and where the next one from it on starts."""
    before = _running(spans, -FAR, lambda end, s: F.when(_kind(s, *kinds), F.greatest(end, s["end"])).otherwise(end))
    after = _running(F.reverse(spans), FAR, lambda start, s: F.when(_kind(s, *kinds), F.least(start, s["start"])).otherwise(start))
    return before, F.reverse(after)


def _link(spans: Column, weak: tuple[str, ...], company: tuple[str, ...], alone: bool) -> Column:
    """``spans`` without those of the ``weak`` kinds that have no ``company`` in scope or, if ``alone``, overlap a strong one."""
    near, next_ = _nearest(spans, *company)
    held, free = (_nearest(spans, *STRONG) if alone else (near, next_))
    rows = F.arrays_zip(spans.alias("span"), near.alias("near"), next_.alias("next"), held.alias("held"), free.alias("free"))

    def stays(row: Column) -> Column:
        span = row["span"]
        close = (row["near"] >= span["start"] - SCOPE) | (row["next"] <= span["end"] + SCOPE)
        apart = (row["held"] <= span["start"]) & (row["free"] >= span["end"]) if alone else F.lit(True)
        return ~_kind(span, *weak) | (close & apart)

    return F.transform(F.filter(rows, stays), lambda row: row["span"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns strong_spans and all_spans, arrays of (start, kind, end) in that order.

    Positions are code points, end exclusive; kind indexes ``KINDS``. Strong kinds stand alone. Weak ones need company,
    which an interval join within the text decides: a bare key counts with an access identifier at most ``SCOPE``
    characters away, an endpoint with an identifier and a secret of any kind. A weak span that overlaps a strong one
    is left out. Null texts are empty and hold nothing. All rows and columns of ``docs`` stay, but for columns of these two names,
    which are replaced. Time grows with the length of a text and the number of its matches, not with their square.
    """
    text = F.coalesce(F.col("_doc.text"), F.lit(""))
    every = lambda p: F.regexp_extract_all(text, F.lit(p), F.lit(0))
    none = F.array().cast("array<string>")
    hits = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc")).select(
        "_doc", *(every(p).alias(k) for k, (p, _, _) in STRONG.items()))
    strong = hits.select("_doc", (F.size("access") > 0).alias("ids"), F.array_sort(F.concat(*(
        _spans(text, F.col(k), p, KINDS.index(k), group, least) for k, (p, group, least) in STRONG.items()))).alias("strong_spans"))
    weak = strong.select("*", *(F.when(F.col("ids"), every(p)).otherwise(none).alias(k) for k, p in WEAK.items()))
    both = weak.select("_doc", "strong_spans", F.greatest(*(F.size(k) for k in WEAK)).alias("weak"), F.array_sort(F.concat("strong_spans", *(
        _spans(text, F.col(k), p, KINDS.index(k), 0, 1) for k, p in WEAK.items()))).alias("spans"))
    near = both.withColumn("spans", F.when(F.col("weak") > 0, _link(F.col("spans"), tuple(WEAK), ("access",), True)).otherwise(F.col("spans")))
    linked = F.when(F.col("weak") > 0, _link(F.col("spans"), ("endpoint",), ("assign", "hex", "key"), False)).otherwise(F.col("spans"))
    return near.select(*(F.col(f"_doc.`{c}`") for c in docs.columns if c not in ("strong_spans", "all_spans")),
                       "strong_spans", linked.alias("all_spans"))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every span found replaced by a mask; texts without secrets, and null ones, are unchanged.

    Spans that overlap or touch inside another get one mask together.
    """
    found = find_secrets(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), "text"))
    ends = _running(F.col("all_spans"), 0, lambda at, span: F.greatest(at, span["end"]))
    starts = F.concat(F.transform("all_spans", lambda span: span["start"]), F.array(F.length("text")))
    between = F.filter(F.arrays_zip(F.concat(F.array(F.lit(0)), ends).alias("start"), starts.alias("end")), lambda s: s["end"] >= s["start"])
    # Finding a character by its number reads the text up to it, so each slice first takes out its own part.
    parts = F.transform(_slices(F.col("between")), lambda own: F.struct(own.alias("own"), F.col("text").substr(
        own[0]["start"] + 1, F.element_at(own, -1)["end"] - own[0]["start"]).alias("text")))
    kept = F.transform("parts", lambda part: F.array_join(F.transform(part["own"], lambda s: part["text"].substr(
        s["start"] - part["own"][0]["start"] + 1, s["end"] - s["start"])), MASK))
    some = F.size("all_spans") > 0
    cut = (found.withColumn("between", F.when(some, between)).withColumn("parts", F.when(some, parts))
           .withColumn("text", F.when(some, F.array_join(kept, MASK)).otherwise(F.col("text"))))
    return cut.select(*(F.col("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns))


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("strong_spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, STRONG), F.sha2(span_text(F.col("strong_spans")), 256).alias("base_sha256"),
                        span_text(F.col("all_spans")).alias("spans"))
