"""Personal data in documents: fixed formats, and identifiers learned from their context.

Addresses, card and phone numbers have formats of their own. Other identifiers
are found by bootstrapping. The seeds are all strings with a known format. The
two words before a seed are a pattern; a pattern is trusted by the share of its
distinct instances that are trusted, and an instance by its best pattern. A few
rounds of this over the graph of patterns and instances leave patterns that
introduce identifiers. Everything that follows these is then looked up, plain
words too; patterns that still nearly always introduce identifiers stay, and
whatever else they introduce is taken as one.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framebox.session import broadcast_if_bounded, materialize

_LOCAL = "[A-Za-z0-9._%+-]"
# A match starts where a run of its first characters starts, or where the last match ended; without this,
# a long run that leads to nothing would be tried again from each of its characters.
FORMATS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# a cheap sign without which a text cannot hold the format
_SIGNS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
# long hexadecimal strings, the format of access keys
KEY = r"(?<![0-9A-Za-z])(?=[a-f]*+[0-9])(?=[0-9]*+[a-f])[0-9a-f]{32,}+(?![0-9A-Za-z])"
# Texts that hold a pattern, or spans learned from one, are broadcast up to this many rows (some 20 MB)
MAX_BROADCAST_ROWS = 200_000
KINDS = (*FORMATS, "key", "context")
# two words, then a word of five or more characters with a digit
CONTEXT = r"(?<!\S)[^\s0-9]{1,40}+\s++[^\s0-9]{1,40}+\s++(?=[^\s0-9]*+[0-9])\S{5,200}"
# the two words before the end of a text
_HEAD = r"(?<!\S)([^\s0-9]{1,40}+\s++[^\s0-9]{1,40}+)\s++[\"'(<\[]*+$"
# a word, and further ones that hold only digits and what is written between them
_FOLLOWING = r"\S{1,200}+(?:\s[().+-]*+[0-9][0-9().+-]*+(?!\S))*+"
_SPAN = "array<struct<kind:string,start:bigint,end:bigint>>"


def matches(text: Column, pattern: str | Column) -> Column:
    """All matches of a pattern, from the left and without overlap, as structs of ``found, start, end`` (characters)."""
    found = F.regexp_extract_all(text, pattern if isinstance(pattern, Column) else F.lit(pattern), 0)
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap).cast("bigint"))
    empty = F.array().cast("array<struct<found:string,start:bigint,end:bigint>>")
    start = F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("out"))

    def step(done: Column, item: Column) -> Column:
        begin = done["at"] + item["gap"]
        end = begin + F.length(item["found"])
        return F.struct(end.alias("at"), F.array_append(done["out"], F.struct(item["found"].alias("found"), begin.alias("start"), end.alias("end"))).alias("out"))

    pairs = F.zip_with(found, F.slice(gaps, 1, F.greatest(F.size(found), F.lit(0))), lambda f, g: F.struct(f.alias("found"), g.alias("gap")))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, step)["out"]).otherwise(empty)


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return found.rlike(rf"^{part}(?:\.{part}){{3}}$")
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def fixed_format_spans(text: Column) -> Column:
    """Spans of ``kind, start, end`` of all fixed formats in a text, by kind and start."""
    none = F.array().cast(_SPAN)

    def spans(kind: str, pattern: str, sign: Column) -> Column:
        good = F.filter(matches(text, pattern), lambda m: _valid(kind, m["found"]))
        return F.when(sign, F.transform(good, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))).otherwise(none)

    digit = text.rlike("[0-9]")
    sign = lambda kind: F.contains(text, F.lit(_SIGNS[kind])) & (digit if kind != "email" else F.lit(True)) if _SIGNS[kind] else digit
    return F.concat(*[spans(k, p, sign(k)) for k, p in FORMATS.items()], spans("key", KEY, digit))


def contexts(text: Column) -> Column:
    """Identifier-like words with the two words before them: structs of ``pattern, instance, start, end``."""
    def told(m: Column) -> Column:
        instance = F.regexp_extract(m["found"], r"[^\s\"'(<\[]*$", 0)
        core = F.regexp_extract(F.regexp_extract(m["found"], r"\S+$", 0), r"[\p{L}\p{N}+](?:.*[\p{L}\p{N}])?", 0)
        head = F.regexp_extract(m["found"], r"^\S+\s+\S+", 0)
        begin = m["start"] + F.length(m["found"]) - F.length(F.regexp_extract(m["found"], r"[\p{L}\p{N}+]\S*$", 0))
        return F.struct(F.lower(F.regexp_replace(head, r"\s+", " ")).alias("pattern"), core.alias("instance"),
                        begin.alias("start"), (begin + F.length(core)).alias("end"))

    return F.when(text.rlike("[0-9]"), F.filter(F.transform(matches(text, CONTEXT), told), lambda c: F.length(c["instance"]) >= 5)).otherwise(
        F.array().cast("array<struct<pattern:string,instance:string,start:bigint,end:bigint>>"))


def seeds(text: Column, fixed: Column) -> Column:
    """The spans of fixed formats that follow two words: structs of ``pattern, instance, start, end``."""
    def told(s: Column) -> Column:
        start = s["start"].cast("int")
        before = text.substr(F.greatest(start - 200, F.lit(0)) + 1, F.least(start, F.lit(200)))
        head = F.regexp_extract(before, _HEAD, 1)
        return F.struct(F.lower(F.regexp_replace(head, r"\s+", " ")).alias("pattern"), text.substr(start + 1, (s["end"] - s["start"]).cast("int")).alias("instance"),
                        s["start"].alias("start"), s["end"].alias("end"))

    return F.filter(F.transform(fixed, told), lambda c: c["pattern"] != "")


def _overlaps(fixed: str, c: Column) -> Column:
    return F.exists(fixed, lambda s: (s["start"] < c["end"]) & (s["end"] > c["start"]))


def _pairs(words: Column) -> Column:
    return F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))


def telling_patterns(docs: DataFrame, edges: DataFrame, likely: DataFrame, min_share: float = 0.4) -> DataFrame:
    """Those of the ``likely`` patterns whose distinct next words in all ``docs`` are identifiers in ``min_share`` of cases.

    Ordinary word pairs that happen to precede an identifier now and then drop
    out here, before texts are searched for what exactly follows. Only pairs and
    hashes of words leave the texts.
    """
    words = F.split(F.lower("text"), r"\s+")
    follows = F.zip_with(_pairs(words), F.slice(words, 3, F.size(words)), lambda p, w: F.struct(p.alias("pattern"), F.xxhash64(w).alias("next")))
    near = docs.select(F.explode(follows).alias("f")).select("f.*").join(broadcast_if_bounded(likely, 1 << 20), "pattern")
    followers = near.distinct().groupBy("pattern").agg(F.count(F.lit(1)).alias("followers"))
    identifiers = edges.distinct().groupBy("pattern").agg(F.count_distinct("instance").alias("identifiers"))
    return followers.join(identifiers, "pattern").where(F.col("identifiers") >= min_share * F.col("followers")).select("pattern")


def introduced(docs: DataFrame, fixed: DataFrame, patterns: DataFrame) -> DataFrame:
    """Whatever follows ``patterns`` in ``docs`` (``doc_id, text_hash, text``), as ``doc_id, text_hash, pattern, instance, start, end, seed``.

    ``fixed`` has the spans of known formats as ``of, hash, fixed``.
    """
    held = docs.select(F.col("doc_id").alias("of"), F.col("text_hash").alias("hash"), F.explode(F.array_distinct(_pairs(F.split(F.lower("text"), r"\s+")))).alias("pattern")).join(
        broadcast_if_bounded(patterns, 1 << 20), "pattern").distinct()
    held = broadcast_if_bounded(materialize(held), MAX_BROADCAST_ROWS)
    found = docs.join(held, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("hash")))
    # lower-cased words hold no \\E, which would end the quotation
    pattern = F.concat(F.lit(r"(?iu)(?<!\S)\Q"), F.array_join(F.split("pattern", " "), r"\E\s++\Q"), F.lit(r"\E\s++" + _FOLLOWING))

    def told(m: Column) -> Column:
        rest = F.regexp_extract(F.regexp_replace(m["found"], r"^\S+\s+\S+\s+", ""), r"(?s)[\p{L}\p{N}+].*$", 0)
        core = F.regexp_extract(rest, r"(?s)^.*[\p{L}\p{N}]", 0)
        start = m["end"] - F.length(rest)
        return F.struct(core.alias("instance"), start.alias("start"), (start + F.length(core)).alias("end"))

    near = found.select("doc_id", "text_hash", "pattern", F.explode(F.transform(matches(F.col("text"), pattern), told)).alias("c")).where("c.instance != ''")
    return near.join(fixed, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("hash"))).select(
        "doc_id", "text_hash", "pattern", "c.*", _overlaps("fixed", F.col("c")).alias("seed"))


def trusted_patterns(seen: DataFrame, rounds: int = 3, min_share: float = 0.8, min_instances: int = 5) -> DataFrame:
    """Patterns that nearly always introduce identifiers, from ``pattern, instance, seed`` rows.

    A pattern is not judged by the trust that its instances have from itself.
    """
    edges = seen.groupBy("pattern", "instance").agg(F.max(F.col("seed").cast("double")).alias("seed"))
    known = edges.groupBy("instance").agg(F.max("seed").alias("seed"))
    edges = materialize(edges.select("pattern", "instance").join(known, "instance"))
    trusted = edges.withColumn("trust", F.col("seed"))
    for turn in range(rounds):
        shares = materialize(trusted.groupBy("pattern").agg(F.avg("trust").alias("share"), F.count("*").alias("instances")).where(F.col("instances") >= min_instances))
        if turn == rounds - 1 or shares.isEmpty():
            break
        scored = edges.join(shares.select("pattern", "share"), "pattern", "left").withColumn("share", F.coalesce("share", F.lit(0.0)))
        best = scored.groupBy("instance").agg(F.max(F.struct("share", "pattern")).alias("best"))
        ranked = scored.join(best, "instance")
        second = ranked.where(F.col("pattern") != F.col("best.pattern")).groupBy("instance").agg(F.max("share").alias("second"))
        other = F.when(F.col("pattern") != F.col("best.pattern"), F.col("best.share")).otherwise(F.coalesce("second", F.lit(0.0)))
        trusted = ranked.join(second, "instance", "left").select("pattern", "instance", F.greatest("seed", other).alias("trust"))
    return shares.where(F.col("share") >= min_share).select("pattern")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")


def _known_formats(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, fixed`` of every row, with the ``seeds`` and ``contexts`` to learn from."""
    text = F.coalesce("text", F.lit(""))
    return materialize(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), text.alias("text"), fixed_format_spans(text).alias("fixed")).select(
        "doc_id", "text_hash", "fixed", seeds(F.col("text"), F.col("fixed")).alias("seeds"),
        F.filter(contexts(F.col("text")), lambda c: ~_overlaps("fixed", c)).alias("contexts")))


def learned_spans(docs: DataFrame, read: DataFrame) -> DataFrame:
    """What trusted patterns introduce beyond the known formats: ``of, hash, learned``, one row per text that holds any.

    ``read`` is the result of :func:`_known_formats`. Texts are searched once for
    the patterns that remain, and never shuffled unless very many hold one.
    """
    edges = read.select(F.explode("seeds").alias("c"), F.lit(True).alias("seed")).unionByName(
        read.select(F.explode("contexts").alias("c"), F.lit(False).alias("seed"))).select("c.pattern", "c.instance", "seed")
    texts = _texts(docs)
    likely = materialize(trusted_patterns(edges))
    if not likely.isEmpty():
        likely = materialize(telling_patterns(texts, edges, likely))
    fixed = read.select(F.col("doc_id").alias("of"), F.col("text_hash").alias("hash"), "fixed").where("hash IS NOT NULL").dropDuplicates(["of", "hash"])
    if likely.isEmpty():
        near = introduced(texts.limit(0), fixed, likely)
    else:
        near = materialize(introduced(texts, fixed, likely))
        edges = edges.join(likely, "pattern", "left_anti").unionByName(near.select("pattern", "instance", "seed"))
        likely = likely.join(trusted_patterns(edges), "pattern", "left_semi")
    return near.where("NOT seed").join(likely, "pattern").groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("hash")).agg(
        F.array_sort(F.collect_set(F.struct(F.lit("context").alias("kind"), "start", "end"))).alias("learned"))


def find(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every row of ``docs`` (``doc_id, text``).

    Returns ``doc_id``, ``text_hash``, ``base`` (spans of the fixed formats
    email, ip, card and phone) and ``spans`` (these, access keys, and what
    trusted patterns introduce), each an array of ``kind, start, end`` in
    characters, ordered by kind as in ``KINDS`` and by start. A NULL or empty
    text has no spans.
    """
    read = _known_formats(docs)
    learned = broadcast_if_bounded(materialize(learned_spans(docs, read)), MAX_BROADCAST_ROWS)
    return read.join(learned, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("hash")), "left").select(
        "doc_id", "text_hash", F.filter("fixed", lambda s: s["kind"] != "key").alias("base"),
        F.concat("fixed", F.coalesce("learned", F.array().cast(_SPAN))).alias("spans"))


def summarize(found: DataFrame) -> DataFrame:
    """Counts by kind, the digest of the fixed formats' spans, and all spans as ``kind:start:end`` joined by commas."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    counts = [number(kind) for kind in FORMATS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, each span of personal data in ``text`` replaced by its kind in square brackets.

    NULL and empty texts stay as they are. The known formats are found again in
    the rows at hand, and only learned spans are joined to them.
    """
    learned = broadcast_if_bounded(materialize(learned_spans(docs, _known_formats(docs))), MAX_BROADCAST_ROWS)
    # one column of structs keeps helper names apart from those of the documents
    rows = docs.select(F.struct("*").alias("row"))
    text = F.col("row.text")
    rows = rows.join(learned, F.col("row.doc_id").eqNullSafe(F.col("of")) & (F.xxhash64(text) == F.col("hash")), "left")
    rows = rows.select("row", F.concat(fixed_format_spans(text), F.coalesce("learned", F.array().cast(_SPAN))).alias("spans"))
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("out"))

    def step(done: Column, s: Column) -> Column:
        before = text.substr((done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        fresh = F.concat(done["out"], F.array(before, F.concat(F.lit("["), s["kind"], F.lit("]"))))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], fresh).otherwise(done["out"]).alias("out"))

    masked = F.aggregate(ordered, start, step, lambda done: F.concat(F.array_join(done["out"], ""), text.substr((done["at"] + 1).cast("int"), F.length(text))))
    masked = F.when(F.size("spans") > 0, masked).otherwise(text)
    return rows.select(*[masked.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
