"""Finding personal data in whole texts.

Strict patterns with checks (octets, Luhn digits, digit counts) give the base
spans. Generous generators then propose further, possibly overlapping spans:
any word with a digit or an at sign, and any run of digit groups. Gradient
boosted trees learn from the base spans what personal data looks like, by its
format and its surroundings, and a threshold calibrated on them says which
proposals to redact as well. Everything is a column expression of the row, so
no text is shuffled and nothing runs outside the JVM.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm.common import saved, table
from vaultline.llm.trees import tree_sql, trees

#: A proposal is redacted if it scores higher than this share of the known personal data.
TYPICAL = 0.2

#: Per kind: the sign a text must hold, and the pattern. Possessive and anchored at the start of a run, the
#: patterns take linear time over long runs; their matches are those of the plain greedy patterns.
KINDS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": ("[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": ("[0-9]", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
GENERATORS = {
    "word": ("[0-9@]", r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"),
    "digits": ("[0-9]", r"[+(]?[0-9](?:[\x20().-]{0,2}[0-9])++"),
}

_DIGITS = "regexp_replace(s.match, '[^0-9]', '')"
#: From the right, every second digit is doubled and its digits summed.
_LUHN = f"""CASE WHEN length({_DIGITS}) BETWEEN 13 AND 19 THEN
    aggregate(sequence(1, length({_DIGITS})), 0, (total, i) -> total + int(substr(
        CASE WHEN i % 2 = 1 THEN '0123456789' ELSE '0246813579' END, int(substr({_DIGITS}, -i, 1)) + 1, 1))) % 10 = 0
    ELSE false END"""
CHECKS = {
    "email": "true",
    "ip": "forall(split(s.match, '[.]'), p -> regexp_replace(p, '^0+', '') RLIKE '^([0-9]?[0-9]?|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$')",
    "card": _LUHN,
    "phone": f"length({_DIGITS}) BETWEEN 9 AND 15",
}

_SPAN = "struct<kind: string, start: int, end: int, match: string, before: string, after: string>"

#: Format and surroundings of a span ``s``.
FEATURES = {
    "length": "s.end - s.start",
    "digits": f"length({_DIGITS})",
    "letters": r"length(regexp_replace(s.match, r'\P{L}', ''))",
    "capitals": r"length(regexp_replace(s.match, r'\P{Lu}', ''))",
    "dots": "length(regexp_replace(s.match, '[^.]', ''))",
    "blanks": "length(regexp_replace(s.match, '[^ ]', ''))",
    "at_sign": "int(contains(s.match, '@'))",
    "plus": "int(startswith(s.match, '+'))",
    "luhn": f"int({_LUHN})",
    "assigned": "int(s.before RLIKE '[=:\"]')",
    "ended": r"int(s.after RLIKE r'^(\s|$)')",
}


def _bind(value: str, name: str, body: str) -> str:
    """SQL that works out ``value`` once and uses it as ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _spans(kind: str, sign: str, pattern: str) -> str:
    """SQL for the leftmost non-overlapping matches in ``text``, with their places in code points.

    A match starts after all matches and all gaps before it. These sums are
    taken over blocks of matches first, so the cost stays near linear for texts
    with very many matches.
    """
    none, total = f"CAST(array() AS array<{_SPAN}>)", "0, (sum, n) -> sum + n)"
    start = "so_far.at + length(cut.gaps[i])"
    spans = f"""aggregate(sequence(block * 256, least(size(sizes), block * 256 + 256) - 1),
        named_struct('at', aggregate(slice(blocks, 1, block), {total}, 'spans', {none}),
        (so_far, i) -> named_struct('at', {start} + length(cut.found[i]), 'spans', concat(so_far.spans, array(
            named_struct('kind', '{kind}', 'start', {start}, 'end', {start} + length(cut.found[i]), 'match', cut.found[i],
            'before', right(cut.gaps[i], 3), 'after', left(cut.gaps[i + 1], 1)))))).spans"""
    blocks = f"transform(sequence(0, (size(sizes) - 1) div 256), block -> aggregate(slice(sizes, block * 256 + 1, 256), {total})"
    whole = _bind("transform(cut.found, (match, i) -> length(cut.gaps[i]) + length(match))", "sizes",
                  _bind(blocks, "blocks", f"flatten(transform(blocks, (own, block) -> {spans}))"))
    cut = f"named_struct('found', regexp_extract_all(text, r'{pattern}', 0), 'gaps', split(text, r'{pattern}', -1))"
    found = _bind(cut, "cut", f"CASE WHEN size(cut.found) = 0 THEN {none} ELSE {whole} END")
    return f"CASE WHEN text RLIKE r'{sign}' THEN {found} ELSE {none} END"


def candidate_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``base`` spans, by kind and then place, and the ``proposed`` ones that overlap none of them.

    A proposal that is exactly a base span stays, marked ``known``.
    """
    rows = docs.withColumn("text", F.coalesce("text", F.lit("")))
    rows = rows.select(*docs.columns, F.concat(*[F.expr(f"filter({_spans(k, *p)}, s -> {CHECKS[k]})") for k, p in KINDS.items()]).alias("base"),
                       F.concat(*[F.expr(_spans(k, *p)) for k, p in GENERATORS.items()]).alias("wide"))
    return rows.withColumn("proposed", F.expr("""transform(filter(wide, s -> NOT exists(base, b ->
        b.start < s.end AND s.start < b.end AND NOT (b.start = s.start AND b.end = s.end))),
        s -> named_struct('start', s.start, 'end', s.end, 'match', s.match, 'before', s.before, 'after', s.after, 'known', exists(base, b -> b.start = s.start AND b.end = s.end)))""")).drop("wide")


def learn_redaction(spans: DataFrame) -> str | None:
    """SQL condition for a span ``s`` to be redacted, from spans ``s`` with the flag ``known``.

    Every span counts: those with equal features are one row, weighted by their
    number. None if there is no known personal data to learn from, or nothing else.
    """
    names = list(FEATURES)
    described = spans.select(F.expr("double(s.known)").alias("label"), *[F.expr(f"double({sql})").alias(n) for n, sql in FEATURES.items()])
    rows = saved(described.groupBy("label", *names).agg(F.count(F.lit(1)).alias("weight")), "spans")
    per_label = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(per_label) < 2:
        return None
    # The trees look for split points in as many rows as the square of the bins.
    bins = max(32, math.isqrt(sum(per_label.values())) + 1)
    model = (GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.3, seed=7, maxBins=bins, weightCol="weight")
             .fit(rows.withColumn("features", array_to_vector(F.array(*names)))))
    margin = " + ".join(f"{w!r}D * ({tree_sql(tree, names)})" for w, tree in zip(model.treeWeights, trees(model), strict=True))
    typical = rows.where("label = 1").agg(F.expr(f"percentile({margin}, {TYPICAL}D, weight)")).first()[0]
    over_spans = " + ".join(f"{w!r}D * ({tree_sql(tree, [f'double({FEATURES[n]})' for n in names])})"
                            for w, tree in zip(model.treeWeights, trees(model), strict=True))
    return f"{over_spans} >= {max(typical, 0.0)!r}D"


def personal_data(docs: DataFrame) -> DataFrame:
    """The personal data in each whole text of ``docs`` (doc_id, text).

    Returns doc_id, the number of spans of each base kind, ``base_sha256`` over
    the base spans and ``spans``, all spans as ``kind:start:end`` in code
    points, comma-joined. Spans that only the trees select are of kind
    ``other`` and never overlap a base span or each other. Null texts count as
    empty; repeated rows give equal results.
    """
    rows = saved(candidate_spans(docs.select("doc_id", "text")).drop("text"), "personal-data")
    redacted = learn_redaction(rows.select(F.explode("proposed").alias("s")))
    if redacted is None:
        extra = F.expr("filter(proposed, s -> false)")
    else:
        # From left to right, a selected proposal is taken if it starts after the one taken before.
        extra = F.expr(f"""aggregate(array_sort(filter(proposed, s -> NOT s.known AND {redacted}),
            (x, y) -> CASE WHEN x.start <> y.start THEN x.start - y.start ELSE y.end - x.end END),
            filter(proposed, s -> false), (taken, s) -> CASE WHEN size(taken) = 0 OR s.start >= element_at(taken, -1).end
            THEN concat(taken, array(s)) ELSE taken END)""")
    listed = "array_join(transform({}, s -> concat({}, ':', s.start, ':', s.end)), ',')"
    return (rows.withColumn("extra", extra).withColumns({"b": F.expr(listed.format("base", "s.kind")), "e": F.expr(listed.format("extra", "'other'"))})
            .select("doc_id", *[F.expr(f"bigint(size(filter(base, s -> s.kind = '{k}')))").alias(f"n_{k}") for k in KINDS],
                    F.sha2("b", 256).alias("base_sha256"),
                    F.concat_ws(",", F.nullif("b", F.lit("")), F.nullif("e", F.lit(""))).alias("spans")))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data(table(spark, folder, "documents"))
