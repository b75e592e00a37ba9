"""Tell the language of pages and documents by combining several kinds of evidence.

* The text: each language has a distribution of letter trigrams, learned from a bounded sample of
  labelled texts. One more distribution, of the same letters in random order, stands for "no language".
* What the markup declares, weighed by how often each declaration agrees with the texts.
* Where the text comes from: the languages of its host, smoothed by those of all hosts with the same
  address suffix, which are smoothed by those of the whole table.

The last two are counted over all rows by grouped aggregation. Bayes' rule joins the evidence.

Defined cases: a NULL or empty text, or one without letters, has the language NULL (undetermined), as
has one that looks clearly more like random letters than like any known language; NULL hosts and declarations
are values of their own; without labelled texts every language is NULL; an empty table gives an empty
result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebound.llm.tables import bounded_sample, stored
from rebound.llm.words import lower_case, text_chunks

SLOTS = 1 << 16
#: Labelled texts that the trigram distributions are learned from, at most.
SAMPLE_ROWS = 5_000
#: Neighbouring trigrams share letters, so each counts as this part of independent evidence.
TRIGRAM_WEIGHT = 1 / 3
#: Rows that a parent level (suffix, whole table) is worth next to a host's own.
PARENT_ROWS = 10.0
#: Prior probability that a text is in no language at all.
NO_LANGUAGE = 1e-6
#: How much better (in nats) random letters must explain each trigram. Texts that mix languages fit none
#: of them well, but still far better than random letters do.
NOISE_MARGIN = 0.5

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True


class TextModel(NamedTuple):
    """Languages in order, and log probabilities by trigram slot; the last column is for no language."""

    languages: list[str]
    table: np.ndarray


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all trigrams with at least two letters, and the row of each; other signs count as spaces."""
    low = lower_case(data)
    low = np.where(_LETTER[low], low, 32).astype(np.uint32)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    code = (low[:-2] << 16 | low[1:-1] << 8 | low[2:]) if len(low) > 2 else low[:0]
    letters = (low != 32).astype(np.int8)
    good = (row[: len(code)] == row[2:]) & (letters[: len(code)] + letters[1 : len(code) + 1] + letters[2:] >= 2) if len(code) else np.zeros(0, bool)
    return ((code[good] * np.uint32(2654435761)) >> np.uint32(16)).astype(np.int64), row[: len(code)][good]


def fit_text_model(labelled: DataFrame) -> TextModel:
    """Learn from labelled (text, language) rows; rows with a NULL in either are left out."""
    some = bounded_sample(labelled.where("text IS NOT NULL AND language IS NOT NULL"), SAMPLE_ROWS, "text").toArrow()
    names = np.array(some["language"].to_pylist(), object)
    languages = sorted(set(names))
    counts = np.zeros((SLOTS, len(languages) + 1))
    random = np.random.default_rng(7)
    for row, data, offsets in text_chunks(some["text"]):
        own = np.searchsorted(languages, names[row : row + len(offsets) - 1]) if languages else np.zeros(0, int)
        slots, rows = _trigrams(data, offsets)
        np.add.at(counts, (slots, own[rows]), 1)
        letters = data[_LETTER[lower_case(data)] | (data == 32)]
        np.add.at(counts[:, -1], _trigrams(random.permutation(letters), np.array([0, len(letters)]))[0], 1)
    counts += 0.5
    table = np.log(counts / counts.sum(axis=0))
    table[:, -1] -= NOISE_MARGIN
    return TextModel(list(languages), table.astype(np.float32))


def text_evidence(text: Column, model: TextModel, spark) -> Column:
    """Log likelihood of the text in each language and, last, in none; NULL for a text without letters."""
    shared = spark.sparkContext.broadcast(model.table)

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        parts = []
        for _, data, offsets in text_chunks(texts):
            slots, rows = _trigrams(data, offsets)
            n = len(offsets) - 1
            sums = np.stack([np.bincount(rows, column[slots], n) for column in shared.value.T], axis=1) * TRIGRAM_WEIGHT
            inside = np.concatenate(([0], np.cumsum(_LETTER[lower_case(data)])))
            some = np.diff(inside[offsets]) > 0
            parts += [list(x) if ok else None for x, ok in zip(sums, some, strict=True)]
        return pa.array(parts, pa.list_(pa.float64()))

    # Otherwise Spark would measure every text once more for each filter on the result, in a worker of its own.
    return measure.asNondeterministic()(text)


def _shares(counts: DataFrame, keys: list[str], parent: Column, languages: int, name: str) -> DataFrame:
    """Smoothed language shares of each group: its own counts plus PARENT_ROWS rows dealt out as in its parent."""
    own = F.transform(F.sequence(F.lit(0), F.lit(languages - 1)), lambda i: F.get("own", i))
    total = F.aggregate(own, F.lit(0.0), lambda a, b: a + b)
    return counts.select(*keys, F.transform(own, lambda x, i: (x + PARENT_ROWS * F.get(parent, i)) / (total + PARENT_ROWS)).alias(name))


def identify(rows: DataFrame, text: Column, declared: Column, host: Column, suffix: Column, labelled: DataFrame) -> DataFrame:
    """rows with one more column, _found: a struct of language and probability."""
    spark = rows.sparkSession
    model = fit_text_model(labelled)
    n = len(model.languages)
    result = "struct<language:string,probability:double>"
    if not n:
        return rows.withColumn("_found", F.lit(None).cast(result))
    evidence = F.struct(
        text_evidence(text, model, spark).alias("text"), F.coalesce(declared, F.lit("")).alias("declared"),
        F.coalesce(host, F.lit("")).alias("host"), F.coalesce(suffix, F.lit("")).alias("suffix"),
    )

    # Which language each text looks like, counted by declaration, host and suffix.
    guess = F.array_position(F.slice("e.text", 1, n), F.array_max(F.slice("e.text", 1, n))).cast("int") - 1
    sums = [F.sum((F.col("guess") == i).cast("double")) for i in range(n)]
    seen = stored(
        rows.select(evidence.alias("e")).where("e.text IS NOT NULL").select("e.*", guess.alias("guess"))
        .groupBy("declared", "suffix", "host").agg(F.array(*sums).alias("own"))
    )
    add = F.array(*[F.sum(F.col("own")[i]) for i in range(n)]).alias("own")
    even = F.array(*[F.lit(1.0 / n)] * n)
    overall = _shares(seen.groupBy().agg(add), [], even, n, "all")
    suffixes = _shares(seen.groupBy("suffix").agg(add).join(overall), ["suffix"], F.col("all"), n, "by_suffix")
    hosts = stored(_shares(seen.groupBy("host", "suffix").agg(add).join(suffixes, "suffix"), ["host", "suffix"], F.col("by_suffix"), n, "prior"))
    # P(declared | language) is proportional to P(language | declared) / P(language) for one declaration.
    claims = seen.groupBy("declared").agg(add).join(overall)
    claims = stored(_shares(claims, ["declared", "all"], F.col("all"), n, "claim").select("declared", F.transform("claim", lambda x, i: x / F.get("all", i)).alias("claim")))

    found = rows.withColumn("_e", evidence)
    hosts = hosts.select(F.struct("host", "suffix").alias("_h"), F.col("prior").alias("_prior"))
    claims = claims.select(F.col("declared").alias("_d"), F.col("claim").alias("_claim"))
    found = found.join(hosts, F.struct("_e.host", "_e.suffix") == F.col("_h"), "left").join(claims, F.col("_e.declared") == F.col("_d"), "left")
    scores = F.transform(
        F.col("_e.text"),
        lambda x, i: F.when(i < n, x + F.log(F.coalesce(F.get("_prior", i), F.lit(1.0 / n))) + F.log(F.coalesce(F.get("_claim", i), F.lit(1.0)))).otherwise(x + float(np.log(NO_LANGUAGE))),
    )
    names = F.array(*map(F.lit, model.languages))
    best = F.array_max("_s")
    total = F.aggregate("_s", F.lit(0.0), lambda a, x: a + F.exp(x - best))
    place = F.array_position("_s", best).cast("int") - 1
    answer = F.when(F.col("_s").isNotNull() & (place < n), F.struct(F.get(names, place).alias("language"), (1 / total).alias("probability")))
    return found.withColumn("_s", scores).select(*[rows[c] for c in rows.columns], answer.cast(result).alias("_found"))


def identify_pages(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """The language of every web page: page_id, language, probability, declared and host.

    pages has page_id, url and html; labelled has text and language.
    """
    visible = F.regexp_replace("html", r"(?is)<(script|style|nav|footer)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    declared = F.lower(F.nullif(F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1), F.lit("")))
    host = F.lower(F.nullif(F.regexp_extract("url", r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit("")))
    rows = pages.select("page_id", visible.alias("text"), declared.alias("declared"), host.alias("host"))
    suffix = F.substring_index("host", ".", -1)
    found = identify(rows, F.col("text"), F.col("declared"), F.col("host"), suffix, labelled)
    return found.select("page_id", "_found.language", "_found.probability", "declared", "host")


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """docs without the rows whose text is in no language; their lang column is the declared language.

    The labels of docs also teach the trigram distributions. Without any label all rows stay.
    """
    labelled = docs.select("text", F.col("lang").alias("language"))
    if labelled.where("text IS NOT NULL AND language IS NOT NULL").isEmpty():
        return docs
    columns = [f"c{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*columns)
    of = dict(zip(docs.columns, columns, strict=True))
    found = identify(plain, F.col(of["text"]), F.col(of["lang"]), F.col(of["source"]), F.lit(None).cast("string"), labelled)
    return found.where("_found IS NOT NULL").select(columns).toDF(*docs.columns)
