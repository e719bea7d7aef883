"""Finds secrets in texts with Spark's own functions: known forms, and strings that look random.

Known forms are a keyword with an assigned value, access keys and long hexadecimal strings.
Other long strings in an encoding's alphabet go through a battery of tests. A chi-squared test
of the alphabet's even use and a test of serial correlation drop strings that are not random. A
likelihood ratio then compares a random draw from the alphabet with an ordinary string in the
same alphabet, which has the letters of words and seldom changes between letters and digits. Its
p-values are held against each other within classes of length, so that at most the wanted
share of the reported strings is ordinary, among short and long ones alike.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"
#: Strings that the battery looks at: whole runs of an encoding's characters.
ENCODED = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"
SHORTEST_VALUE = 6

#: Kinds of span, in the order in which spans of equal start are listed.
KINDS = ["assign", "access", "hex", "random"]

#: Share of each letter of a group among the letters of ordinary names. Rare ones count more than
#: in prose, for abbreviations and other languages.
LETTER_SHARES = {"E": 0.12, "AHINORST": 0.07, "CDLMU": 0.032, "BFGPWY": 0.019, "JKQVXZ": 0.0077}
#: Kinds of character besides letters.
DIGITS, SIGNS = "0123456789", "+/"
#: Standard deviations beyond which a string is not random.
NOT_RANDOM = 3.7
#: P-values are counted in steps of this factor, down to PVALUE_STEPS of them.
PVALUE_STEP, PVALUE_STEPS = 2.0, 200


@dataclass(frozen=True)
class Encoding:
    name: str
    alphabet: str
    pattern: str
    #: Chance that the kind of character changes from one place to the next in ordinary strings.
    changes: float


#: The first whose pattern fits a string is its encoding.
ENCODINGS = [
    Encoding("hex", "0123456789ABCDEF", r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", 0.05),  # numbers with few letters
    Encoding("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+=*$", 0.1),
    Encoding(
        "base64",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
        r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])[A-Za-z0-9+/_-]+=*$",
        0.2,  # names that join capitalized words
    ),
]


def spans_of(text: Column, pattern: str, found: Column) -> Column:
    """Start, end and text of all matches, in characters; found holds their texts.

    What lies between matches is what split() returns, so the places are running lengths.
    """
    gaps = F.when(F.size(found) > 0, F.split(text, pattern, -1)).otherwise(F.array().cast("array<string>"))
    pieces = F.zip_with(found, gaps, lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap")))
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.length(piece["value"])
        span = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(end.isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span))).alias("spans"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda state: state["spans"])


def randomness(value: Column) -> Column:
    """Tests of a string in a known encoding: struct of length_class and step (of its p-value), else null.

    The p-value is one over the likelihood ratio of a random and an ordinary string, which bounds
    the chance that an ordinary one has such a ratio or a larger one (Markov's inequality). It is
    1, step 0, for strings that fail the other tests.
    """
    body = F.regexp_replace(F.translate(value, "-_", "+/"), "=+$", "")
    length = F.length(body)
    step = F.lit(None).cast("int")
    for encoding in reversed(ENCODINGS):
        tests = _evenly_used(body, length, encoding.alphabet) & _uncorrelated(body, length, encoding.alphabet)
        steps = F.floor(_likelihood_ratio(body, length, encoding) / math.log(PVALUE_STEP))
        own = F.when(tests, F.greatest(F.lit(0), F.least(steps, F.lit(PVALUE_STEPS)))).otherwise(0).cast("int")
        step = F.when(F.regexp_like(value, F.lit(encoding.pattern)), own).otherwise(step)
    return F.when(step.isNotNull(), F.struct(F.floor(F.log2(length)).cast("int").alias("length_class"), step.alias("step")))


def _likelihood_ratio(body: Column, length: Column, encoding: Encoding) -> Column:
    """Logarithm of the chance of a string as a random draw, less that of it as an ordinary string.

    An ordinary string keeps to its kind of character or changes to one of the others, and then
    takes a character of that kind.
    """
    alphabet = encoding.alphabet
    kinds = sum(any(map(same, alphabet)) for same in (str.isupper, str.islower, str.isdigit, SIGNS.__contains__))
    shares = {group: share for group, share in LETTER_SHARES.items() if set(group) & set(alphabet)}
    letters = sum(share * len(set(group) & set(alphabet)) for group, share in shares.items())
    chances = {group: share / letters for group, share in shares.items()}
    chances |= {group: 1 / len(set(group) & set(alphabet)) for group in (DIGITS, SIGNS) if set(group) & set(alphabet)}
    runs = F.regexp_replace(F.regexp_replace(F.regexp_replace(body, "[A-Z]+", "A"), "[a-z]+", "a"), "[0-9]+", "0")
    changes = F.length(F.regexp_replace(runs, "[+/]+", "+")) - 1
    ordinary = changes * math.log(encoding.changes / (kinds - 1)) + (length - 1 - changes) * math.log(1 - encoding.changes) - math.log(kinds)
    for group, chance in chances.items():
        ordinary += (length - F.length(F.translate(F.upper(body), group, ""))) * math.log(chance)
    return -length * math.log(len(alphabet)) - ordinary


def _evenly_used(body: Column, length: Column, alphabet: str) -> Column:
    """Chi-squared test that each character of the alphabet is equally likely (Wilson-Hilferty)."""
    size, free = len(alphabet), len(alphabet) - 1
    letters = F.array(*map(F.lit, alphabet))
    squares = F.aggregate(letters, F.lit(0.0), lambda total, c: total + F.pow(length - F.length(F.replace(body, c, F.lit(""))), F.lit(2.0)))
    statistic = squares * size / length - length
    return (F.pow(statistic / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / (2 / (9 * free)) ** 0.5 < NOT_RANDOM


def _uncorrelated(body: Column, length: Column, alphabet: str) -> Column:
    """Test that a character's place in the alphabet says nothing about the next one's."""
    middle, spread = (len(alphabet) + 1) / 2, (len(alphabet) ** 2 - 1) / 12
    places = F.transform(F.split(body, ""), lambda c: F.position(c, F.lit(alphabet)) - middle)
    products = F.zip_with(places, F.slice(places, F.lit(2), length), lambda a, b: a * F.coalesce(b, F.lit(0.0)))
    total = F.aggregate(products, F.lit(0.0), lambda total, x: total + x)
    return F.abs(total / spread / F.sqrt(length - 1)) < NOT_RANDOM


def _matches(docs: DataFrame) -> DataFrame:
    """Each row as a whole, its text and the texts of all matches in it."""
    patterns = {"assign": ASSIGNED, "access": ACCESS_KEY, "hex": HEX_STRING, "encoded": ENCODED}
    rows = docs.select(F.struct("*").alias("row")).withColumn("text", F.coalesce(F.col("row.text").cast("string"), F.lit("")))
    return rows.select("row", "text", *(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(name) for name, p in patterns.items()))


def random_cutoffs(matches: DataFrame, discovery_rate: float) -> dict[int, int]:
    """For each class of length, the first p-value step at which at most discovery_rate of the found are ordinary.

    Benjamini and Hochberg's rule on counts: of m strings, m * p ordinary ones are expected at a
    p-value of p or less. There is a row for each step and power of two of length at most.
    """
    tested = matches.select(F.explode("encoded").alias("value")).select(randomness(F.col("value")).alias("found"))
    counts: dict[int, dict[int, int]] = {}
    for row in tested.where("found is not null").groupBy("found.length_class", "found.step").count().collect():
        counts.setdefault(row.length_class, {})[row.step] = row["count"]
    cutoffs = {}
    for length_class, steps in counts.items():
        tests = sum(steps.values())
        for step in range(1, PVALUE_STEPS + 1):
            found = sum(n for at, n in steps.items() if at >= step)
            if found and tests * PVALUE_STEP**-step <= discovery_rate * found:
                cutoffs[length_class] = step
                break
    return cutoffs


def find_secrets(docs: DataFrame, discovery_rate: float = 0.01) -> DataFrame:
    """row (all columns of docs) and spans (start, rank in KINDS, end) of the secrets in each whole text.

    docs needs the column text, whatever else it has. Starts count characters from 0, ends are
    exclusive. Spans are sorted; those of known forms may overlap, those of random strings only
    fill in where no known form was found. A null or empty text has none. Each repeated row is
    scanned and counted.
    """
    matches = _matches(docs)
    cutoffs = random_cutoffs(matches, discovery_rate)
    text = F.col("text")
    ranked = lambda spans, rank: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end")))
    long_enough = lambda s: F.length(F.regexp_extract(s["value"], ASSIGNED, 2)) >= SHORTEST_VALUE
    known = F.concat(
        ranked(F.filter(spans_of(text, ASSIGNED, F.col("assign")), long_enough), 0),
        ranked(spans_of(text, ACCESS_KEY, F.col("access")), 1),
        ranked(spans_of(text, HEX_STRING, F.col("hex")), 2),
    )
    rows = matches.select("row", "text", "encoded", known.alias("known"))
    random = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    if cutoffs:
        limits = F.create_map(*(F.lit(x) for pair in sorted(cutoffs.items()) for x in pair))
        is_random = lambda s: F.coalesce(F.transform(F.array(randomness(s["value"])), lambda r: r["step"] >= F.try_element_at(limits, r["length_class"]))[0], F.lit(False))
        apart = lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
        random = ranked(F.filter(spans_of(text, ENCODED, F.col("encoded")), lambda s: apart(s) & is_random(s)), 3)
    return rows.select("row", F.array_sort(F.concat("known", random)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """docs with each secret in text replaced by a mark; overlapping ones by one mark."""
    text = F.col("row.text").cast("string")

    def cut(state: Column, span: Column) -> Column:
        before = F.substr(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        marked = F.when(span["start"] >= state["at"], F.concat(state["out"], before, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), marked.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("spans", start, cut, lambda state: F.concat(state["out"], F.substr(text, state["at"] + 1)))
    found = find_secrets(docs)
    return found.select(*(F.when(F.size("spans") > 0, clean).otherwise(text).alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
