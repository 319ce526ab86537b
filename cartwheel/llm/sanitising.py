"""Find personal data and the words that give it away, by DataFrame functions only.

Fixed patterns find addresses and numbers.  Each value found is a protected entity.  Corpus
co-occurrence then tells how much a word discloses of it: the pointwise mutual information
of word and entity, as a share of the entity's own information.  Words beyond the disclosure
threshold are spans wherever they occur; sanitising puts a general label in place of each.

Values that are new each time, such as passwords and access keys, are protected too.  The name
that they are assigned to gives them away: it is seen with ever different values, all of which
look random.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.work import stored

# Patterns of each kind.  Matches start at the end of the last one or where a run of usable
# characters starts, and loops go over single characters, so long runs cost no stack and no
# repeated scans.
LOCAL, HOST = "A-Za-z0-9._%+-", "A-Za-z0-9-"
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]+@[{HOST}]+(?=\.[{HOST}])(?:[{HOST}.](?<!\.\.))+(?<!\.)",
    "ip": r"(?:\G|(?<![0-9]))[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[0-9\x20-](?<![\x20-][\x20-]))+(?<=[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What stands after an equals sign or a colon, and the name before that sign.
ASSIGNED = r"(?<=[=:][\x20\"']{0,2})(?=[A-Za-z0-9+/_-]*[0-9])[A-Za-z0-9+/_-]{12,}"
NAME = r"([A-Za-z][A-Za-z0-9_.-]*)[\x20\"']*[=:][\x20\"']*$"
NAME_REACH = 64
SWITCH = "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])"
RANDOM = 3  # changes between letters and digits in a value that looks random
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
NEIGHBOURS = 4  # words on each side that tell one passage with a word from another
SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"


def acceptable(kind: str, match: Column) -> Column:
    """Whether a match of a pattern is personal data of that kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {
        "email": lambda: F.lit(True),
        "ip": lambda: match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
        "card": lambda: F.length(digits).between(16, 19) & F.call_function("luhn_check", digits),
        "phone": lambda: F.length(digits).between(8, 15),
    }[kind]()


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern as structs of value, start and end in characters."""
    between = F.transform(F.split(text, pattern), F.char_length)
    start = F.struct(F.lit(0).alias("end"), F.expr("cast(array() as array<struct<value:string,start:int,end:int>>)").alias("found"))

    def step(s: Column, m: Column) -> Column:
        begin = s["end"] + m["gap"]
        end = begin + F.char_length(m["value"])
        return F.struct(end.alias("end"), F.concat(s["found"], F.array(F.struct(m["value"].alias("value"), begin.alias("start"), end.alias("end")))).alias("found"))

    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), between.alias("gap"))
    return F.aggregate(F.filter(pairs, lambda m: m["value"].isNotNull()), start, step, lambda s: s["found"])


def base_spans(docs: DataFrame) -> DataFrame:
    """Add base: spans of personal data by fixed patterns, by kind and then by start."""
    parts = []
    for kind, pattern in PATTERNS.items():
        found = F.filter(matches(F.col("text"), pattern), lambda m: acceptable(kind, m["value"]))
        spans = F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")))
        parts.append(F.when(F.col("text").rlike(pattern), spans).otherwise(F.expr(f"cast(array() as {SPAN})")))
    return docs.withColumn("base", F.concat(*parts))


def context(text: Column, span: Column, reach: int) -> Column:
    """A number for what stands around a span."""
    left = F.greatest(span["start"] - reach, F.lit(0))
    return F.xxhash64(text.substr(left + 1, span["end"] - left + reach)).alias("context")


def secret_values(found: DataFrame, reach: int, support: int) -> DataFrame:
    """(row, span, context): random values of names that are seen with `support` different ones or more."""
    text = F.col("text")
    values = found.where(text.rlike(ASSIGNED)).select("row", "text", F.explode(matches(text, ASSIGNED)).alias("match"))
    values = values.where(F.regexp_count("match.value", F.lit(SWITCH)) >= RANDOM)
    first = F.greatest(F.col("match.start") - NAME_REACH, F.lit(0))
    before = text.substr(first + 1, F.col("match.start") - first)
    name = F.lower(F.regexp_extract(before, NAME, 1)).alias("name")
    span = F.struct(F.lit("secret").alias("kind"), "match.start", "match.end", "match.value").alias("span")
    named = stored(values.select("row", span, name, context(text, F.col("match"), reach)).where("name != ''"), "assigned_values")
    telling = named.groupBy("name").agg(F.count_distinct("span.value").alias("n")).where(F.col("n") >= support).select("name")
    return named.join(telling, "name").select("row", "span", "context")


def document_terms(found: DataFrame) -> DataFrame:
    """(row, term): each word of each document once, in small letters."""
    terms = found.select("row", F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("term"))
    return terms.where("term != ''")


def disclosing_terms(found: DataFrame, secrets: DataFrame, reach: int, threshold: float, support: int) -> DataFrame:
    """(term): words whose presence anywhere in a document gives away personal data."""
    near = found.where(F.size("base") > 0).select("row", "text", F.explode("base").alias("span"))
    near = near.select("row", "span", context(F.col("text"), F.col("span"), reach)).unionByName(secrets)
    near = near.select("row", F.col("span.value").alias("entity"), "context").distinct()
    counts = near.groupBy("entity").agg(F.count_distinct("row").alias("with_entity"), F.count_distinct("context").alias("contexts"))
    entities = stored(counts.where(F.col("contexts") >= support).drop("contexts"), "entities")
    # `support` contexts of a row are as many as the decision needs.
    few = lambda c: F.slice(F.collect_set(c), 1, support)
    near = near.join(entities.select("entity"), "entity", "left_semi").groupBy("row", "entity").agg(few("context").alias("contexts"))
    near = stored(near, "entity_contexts")

    texts = found.join(near.select("row").distinct(), "row", "left_semi").select("row", F.split(F.lower("text"), r"\s+").alias("words"))
    passage = lambda i: F.xxhash64(F.slice("words", F.greatest(i - NEIGHBOURS, F.lit(0)) + 1, 2 * NEIGHBOURS + 1))
    words = texts.select("row", F.explode(F.transform("words", lambda w, i: F.struct(w.alias("term"), passage(i).alias("passage")))).alias("word"))
    words = words.select("row", "word.*").where("term != ''").groupBy("row", "term").agg(few("passage").alias("passages"))
    tagged = lambda kind, values: F.transform(values, lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value")))
    seen = F.concat(tagged("row", F.array("row")), tagged("context", F.col("contexts")), tagged("passage", F.col("passages")))
    seen = words.join(near, "row").select("entity", "term", F.explode(seen).alias("seen")).select("entity", "term", "seen.*").distinct()
    number = lambda kind: F.count_if(F.col("kind") == kind)
    pairs = seen.groupBy("entity", "term").agg(number("row").alias("with_both"), F.least(number("context"), number("passage")).alias("contexts"))
    pairs = pairs.where(F.col("contexts") >= support)
    rows = document_terms(found).groupBy("term").agg(F.count("*").alias("with_term"))
    total = found.agg(F.count("*").alias("total"))
    known = pairs.join(rows, "term").join(entities, "entity").crossJoin(F.broadcast(total))  # total is one row
    information = F.ln(F.col("total") / F.col("with_entity"))
    mutual = F.ln(F.col("with_both") * F.col("total") / (F.col("with_term") * F.col("with_entity")))
    return known.where(mutual >= threshold * information).select("term").distinct()


def places(text: Column, terms: Column, base: Column) -> Column:
    """Spans of kind term: every word of the text that is one of the terms and outside personal data."""
    start = F.struct(F.lit(0).alias("end"), F.expr(f"cast(array() as {SPAN})").alias("found"))

    def step(s: Column, word: Column) -> Column:
        end = s["end"] + F.char_length(word)
        span = F.struct(F.lit("term").alias("kind"), s["end"].alias("start"), end.alias("end"), word.alias("value"))
        free = F.array_contains(terms, F.lower(word)) & ~F.exists(base, lambda b: (b["start"] < end) & (s["end"] < b["end"]))
        return F.struct((end + 1).alias("end"), F.when(free, F.concat(s["found"], F.array(span))).otherwise(s["found"]).alias("found"))

    return F.aggregate(F.split(text, r"\s"), start, step, lambda s: s["found"])


def find_personal_data(docs: DataFrame, reach: int = 60, threshold: float = 0.9, support: int = 3) -> DataFrame:
    """Add base and spans to doc_id and text: arrays of kind, start, end and value.

    base holds what the fixed patterns find, by kind (email, ip, card, phone) and start; spans
    adds random values (kind secret) of names that have `support` different ones or more, and
    every occurrence, in any document, of words (kind term) that disclose at least
    `threshold` of the information of such a value.  Words count as occurring with a value when
    one document has both.  There, the value must have `support` different contexts or more, of
    `reach` characters on each side, and the word as many different neighbours, so that copies
    of one document count once, also changed ones.  Starts and
    ends count characters.  Null text is empty; repeated rows and rows without an id are
    documents of their own.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = stored(base_spans(docs).withColumn("row", F.monotonically_increasing_id()), "personal_data")
    secrets = stored(secret_values(found, reach, support), "secret_values")
    telling = stored(disclosing_terms(found, secrets, reach, threshold, support), "disclosing_terms")
    terms = document_terms(found).join(telling, "term").groupBy("row").agg(F.collect_list("term").alias("terms"))
    hidden = secrets.groupBy("row").agg(F.sort_array(F.collect_list("span")).alias("secrets"))
    added = hidden.join(terms, "row", "full")
    nothing = F.expr(f"cast(array() as {SPAN})")
    known = F.concat("base", F.coalesce("secrets", nothing))
    marked = F.when(F.col("terms").isNotNull(), places(F.col("text"), F.col("terms"), known))
    return found.join(added, "row", "left").select("doc_id", "text", "base", F.concat(known, F.coalesce(marked, nothing)).alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with a label such as [EMAIL] in place of each span; of overlapping ones the first."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))

    def step(s: Column, m: Column) -> Column:
        label = F.concat(F.lit("["), F.upper(m["kind"]), F.lit("]"))
        longer = F.concat(s["text"], text.substr(s["end"] + 1, m["start"] - s["end"]), label)
        free = m["start"] >= s["end"]
        return F.struct(F.when(free, longer).otherwise(s["text"]).alias("text"), F.greatest(s["end"], m["end"]).alias("end"))

    return F.aggregate(ordered, start, step, lambda s: F.concat(s["text"], text.substr(s["end"] + 1, F.char_length(text))))
