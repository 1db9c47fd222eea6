"""Personal data in texts: fixed patterns, and identifiers that their contexts give away.

Four kinds have a fixed form: e-mail and IP addresses, card and phone numbers. They serve as seeds
for what has none. Every word with a digit and at least six characters is a possible identifier. The
two words before it, or before a seed, are its context; earlier identifiers count as one word there,
whatever they are, and near the start of a text one word is enough. Contexts and identifiers form a graph: a context is trusted as far as known
personal data fills it, an identifier as far as its contexts are trusted. After a few rounds over
that graph, identifiers in trusted contexts are reported too.

All steps are built-in functions; positions are in code points, ends exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from targetflow.llm.arrays import let, parts, running
from targetflow.session import ensure_checkpoint_dir

# Runs are matched whole (possessively), so long runs that are no match cost no second look.
KINDS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IDENTIFIER = "identifier"
# Words with a digit or an e-mail address: every span of a fixed kind starts in such a word.
MARKED_WORD = r"(?<!\S)(?:[^\s0-9]*+[0-9]|(?=\S*?[A-Za-z._%+-]@[A-Za-z-]++\.[A-Za-z-]))\S*+"
# Stands for an earlier identifier in a context; no other word there has a digit.
EARLIER = "0"
# A long run of hexadecimal digits with letters among them is often a key or token. Checksums look the
# same, so such a word seeds its context but is reported only where that is trusted.
KEY_FORM = r"^(?=[0-9]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{32,}$"
ROUNDS = 3
# A context needs this many different known identifiers, and this trust, to point to new ones.
LEAST_SEEDS = 5
LEAST_TRUST = 0.8
SPANS = "array<struct<start:int,kind:int,end:int>>"


def _matches(text: Column, pattern: str) -> Column:
    """Matches with their place: array of (start, end, before, value); ``before`` is the text since the last one."""
    def places(pairs: Column) -> Column:
        ends = running(pairs, F.lit(0), lambda end, pair: end + F.length(pair["before"]) + F.length(pair["value"]), "int")
        return F.transform(F.arrays_zip(pairs.alias("pair"), ends.alias("end")), lambda m: F.struct(
            (m["end"] - F.length(m["pair"]["value"])).alias("start"), m["end"].alias("end"),
            m["pair"]["before"].alias("before"), m["pair"]["value"].alias("value")))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = let(values, lambda found: F.arrays_zip(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("before"), found.alias("value")))
    none = F.array().cast("array<struct<start:int,end:int,before:string,value:string>>")
    return F.when(text.rlike(pattern), let(pairs, places)).otherwise(none)


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts double, less 9 if over 9."""
    places = F.sequence(F.lit(1), F.length(digits))

    def value(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        double = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return F.when(i % 2 == 0, double).otherwise(digit)
    return F.aggregate(F.transform(places, value), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.coalesce(F.substring(p, 1, 3).try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _fixed_spans(text: Column) -> Column:
    """Spans of the four fixed kinds with their text, sorted by start, then kind."""
    def of_kind(number: int, kind: str, pattern: str) -> Column:
        valid = F.filter(_matches(text, pattern), lambda m: _valid(kind, m["value"]))
        return F.transform(valid, lambda m: F.struct(m["start"].alias("start"), F.lit(number).alias("kind"), m["end"].alias("end"),
                                                    F.lower(m["value"]).alias("value")))
    found = [of_kind(n, kind, pattern) for n, (kind, pattern) in enumerate(KINDS.items())]
    return F.sort_array(F.concat(*found))


def _with_spans(words: Column, spans: Column, describe: Callable[[Column, Column], Column], sizes: tuple[int, ...] = (4096, 64)) -> Column:
    """``describe(word, spans)`` for every word, with only the spans near it; both lists are in order."""
    if not sizes:
        return F.transform(words, lambda word: describe(word, spans))

    def part(own: Column) -> Column:
        first, last = F.element_at(own, 1)["start"], F.element_at(own, -1)["end"]
        near = let(F.struct(first.alias("first"), last.alias("last")), lambda reach: F.filter(
            spans, lambda s: (s["end"] > reach["first"]) & (s["start"] < reach["last"])))
        return let(near, lambda found: _with_spans(own, found, describe, sizes[1:]))
    return F.flatten(F.transform(parts(words, sizes[0]), part))


def _marked_words(text: Column, spans: Column) -> Column:
    """Marked words with up to two words before them, without those that only continue a span."""
    def describe(m: Column, near: Column) -> Column:
        before = F.substring_index(F.regexp_replace(m["before"], r"\s+", " "), " ", -3)
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"), F.lower(before).alias("before"),
                        F.filter(near, lambda s: (s["start"] >= m["start"]) & (s["start"] < m["end"])).alias("seeds"),
                        F.exists(near, lambda s: (s["start"] < m["start"]) & (s["end"] > m["start"])).alias("inside"))
    described = let(_matches(text, MARKED_WORD), lambda words: _with_spans(words, spans, describe))
    return F.filter(described, lambda w: (F.size(w["seeds"]) > 0) | ~w["inside"])


def _candidates(words: Column) -> Column:
    """Seeds and possible identifiers: start, end, context, value, and whether they are known personal data."""
    def describe(w: Column, i: Column) -> Column:
        earlier = F.when(i > 0, F.concat(F.when(i > 1, EARLIER + " ").otherwise(""), F.get(words, i - 1)["before"], F.lit(f" {EARLIER} ")))
        near = F.regexp_replace(F.concat(F.coalesce(earlier, F.lit("")), w["before"]), " +", " ")
        context = F.trim(F.regexp_extract(near, r"(?:\S+ )?\S+ ?$", 0))
        value = F.lower(F.regexp_replace(w["value"], r"^\W+|\W+$", ""))
        start = (w["start"] + F.length(F.regexp_extract(w["value"], r"^\W*", 0))).cast("int")

        def candidate(start: Column, end: Column, value: Column, covered: Column, known: Column) -> Column:
            return F.struct(start.alias("start"), end.alias("end"), context.alias("context"), value.alias("value"),
                            covered.alias("covered"), known.alias("known"))
        word = candidate(start, (start + F.length(value)).cast("int"), value, F.lit(False), value.rlike(KEY_FORM))
        seeds = F.transform(w["seeds"], lambda s: candidate(s["start"], s["end"], s["value"], F.lit(True), F.lit(True)))
        return F.when(F.size(w["seeds"]) > 0, seeds).otherwise(F.array(word))
    return F.filter(F.flatten(F.transform(words, describe)), lambda c: (c["context"] != "") & (c["covered"] | (F.length(c["value"]) >= 6)))


def _meet(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on a column that is unique on the right and may be hot on the left.

    The key is wrapped so that both sides are shuffled for the join, which lets Spark split a hot one.
    """
    wrapped = F.struct(F.col(key))
    return left.withColumn("_key", wrapped).join(right.withColumn("_key", wrapped).drop(key), "_key").drop("_key")


def _trusted(candidates: DataFrame) -> DataFrame:
    """Pairs of context and value that the graph of both trusts.

    A context is judged by what other contexts, or a fixed form, say of its values; what it says of
    them itself doesn't count.
    """
    edges = candidates.groupBy("context", "value").agg(F.max(F.col("known").cast("double")).alias("known")).checkpoint()
    known = edges.groupBy("value").agg(F.max("known").alias("known"))
    judged = _meet(edges.select("context", "value"), known, "value").checkpoint()
    contexts = None
    for _ in range(ROUNDS):
        trust = F.col("known")
        told = judged
        if contexts is not None:
            said = _meet(edges.select("context", "value"), contexts, "context")
            best = said.groupBy("value").agg(F.max(F.struct("context_trust", "context")).alias("best"))
            others = _meet(said, best, "value").groupBy("value", "best").agg(
                F.coalesce(F.max(F.when(F.col("context") != F.col("best.context"), F.col("context_trust"))), F.lit(0.0)).alias("second"))
            told = judged.join(others, "value", "left")
            outside = F.when(F.col("best.context") == F.col("context"), F.col("second")).otherwise(F.col("best.context_trust"))
            trust = F.greatest("known", F.coalesce(outside, F.lit(0.0)))
        contexts = (told.groupBy("context").agg(F.avg(trust).alias("context_trust"), F.sum("known").alias("seeds"))
                    .filter(F.col("seeds") >= LEAST_SEEDS).drop("seeds").checkpoint())
    return _meet(edges.select("context", "value"), contexts.filter(F.col("context_trust") >= LEAST_TRUST), "context").select("context", "value")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, row_key and spans (start, kind, end) of personal data in every text, sorted by start.

    ``kind`` counts through KINDS, and stands one past them for identifiers found by context; those
    never overlap a span of a fixed kind. A null or empty text has no spans. One row per input row;
    ``row_key`` hashes id and text, so equal rows share key and spans.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = (rows.withColumn("fixed", _fixed_spans(text)).withColumn("words", _marked_words(text, F.col("fixed")))
             .select("doc_id", row_key("doc_id", "text").alias("row_key"), F.transform("fixed", lambda s: s.dropFields("value")).alias("fixed"),
                     _candidates(F.col("words")).alias("candidates"))
             .checkpoint())
    candidates = found.select("row_key", F.inline("candidates"))
    hidden = candidates.filter(~F.col("covered")).select("row_key", "context", "value", "start", "end")
    new = F.struct("start", F.lit(len(KINDS)).alias("kind"), "end")
    added = (hidden.join(_trusted(candidates), ["context", "value"])
             .groupBy("row_key").agg(F.collect_set(new).alias("added")))
    spans = F.sort_array(F.concat("fixed", F.coalesce("added", F.array().cast(SPANS))))
    return found.join(added, "row_key", "left").select("doc_id", "row_key", spans.alias("spans"))


def row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col))


def describe_spans(spans: Column) -> Column:
    """The spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in [*KINDS, IDENTIFIER]])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input with every span replaced by its kind in brackets, such as ``[email]``.

    Overlapping spans are replaced as one, named for the first. All columns are kept.
    """
    found = find_personal_data(docs, id_col, text_col).filter(F.size("spans") > 0)
    spans = found.groupBy("row_key").agg(F.first("spans").alias("spans"))
    names = F.array(*[F.lit(f"[{k}]") for k in [*KINDS, IDENTIFIER]])
    text = F.col(f"_docs.{text_col}")

    def replace(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        fresh = span["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(done["out"], gap, F.get(names, span["kind"]))).otherwise(done["out"]).alias("out"))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("_found.spans", start, replace, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    key = F.xxhash64(F.col(f"_docs.{id_col}").cast("long"), text)
    joined = docs.alias("_docs").join(spans.alias("_found"), key == F.col("_found.row_key"), "left")
    kept = [F.when(F.col("_found.spans").isNull(), text).otherwise(clean).alias(c) if c == text_col else F.col(f"_docs.`{c}`")
            for c in docs.columns]
    return joined.select(*kept)
