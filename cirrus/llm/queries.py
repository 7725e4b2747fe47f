"""The operators of this package applied to the tables of a folder, one function per result."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cirrus.llm import (
    bpe, chat, decontaminate, hard_negatives, language, licenses, neighbours, pii, quality, repeats, simhash, url_rules, vector_codes,
)
from cirrus.llm.vectors import stored
from cirrus.sources.tables import read_table


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the measures of its text, whether a hard limit rejects it, and the verdict."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    measured = stored(quality.with_measures(docs, "_measures").drop("text"), "text-measures")
    return quality.judge(measured, quality.fit_rules(measured)).select("doc_id", "_quality.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest doc_id of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return found.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def _joined_digest(values: Column) -> Column:
    return F.sha2(F.concat_ws(",", values), 256)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words that belong to benchmark passages, and which items leaked."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "_leaks.n_words",
        "_leaks.n_hit",
        F.size("_leaks.items").cast("long").alias("n_items"),
        _joined_digest(F.col("_leaks.items")).alias("items_sha256"),
        (F.col("_leaks.n_hit") > 0).alias("contaminated"),
        F.col("_leaks.spans").alias("spans"),
    )


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the number and digest of its token ids, and the digest of what they decode to."""
    ranks = bpe.default_ranks()
    encoded = bpe.encode(read_table(spark, tables_dir, "documents"), ranks)
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _joined_digest(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("token_ids"), ranks), 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words in passages that occur elsewhere too, and the digest of the words left."""
    found = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"), "removed")


def private_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much personal data of each checked kind it holds, and where all of it stands."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = pii.find_private(docs, pii.fit_classifier(docs))
    spans = F.col("_private")
    base = F.filter(spans, lambda s: s["rank"] < len(pii.BASE_KINDS))

    def written(found: Column) -> Column:
        return F.concat_ws(",", F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, pii.BASE_KINDS), F.sha2(written(base), 256).alias("base_sha256"), written(spans).alias("spans"),
        F.size(spans).cast("long").alias("n_spans"),
    )


#: Rules for the web pages: what is allowed and blocked by host and path.
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: host and path of its URL, the rule that decides on it, and the verdict."""
    rules = url_rules.RuleFiles.write(spark.createDataFrame(URL_RULES, "rule string, action string"))
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_rules.judge(pages, rules).select("page_id", "_url.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the predicted language, by a model that learns from three quarters of the documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.train(*language.sample(docs.filter(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.reliable")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the licence that its whole text is, and those that lines, blocks or runs of blocks in it are."""
    return found_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"), licenses.known_licenses(spark))


def found_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, license, notices) for each row of (doc_id, text), also where ids are null or repeated."""
    docs = docs.withColumn("row", F.monotonically_increasing_id()).withColumn("passages", licenses.passages(F.col("text"), known))
    parts = F.concat(F.coalesce(F.split("text", "\n"), F.array()), F.coalesce("passages", F.array()))
    whole = F.array(F.struct(F.lit(True).alias("whole"), F.col("text").alias("text")))
    texts = docs.select("row", "doc_id", F.inline(F.concat(whole, F.transform(parts, lambda x: F.struct(F.lit(False).alias("whole"), x.alias("text"))))))
    found = licenses.recognise(texts, known).filter("whole or _license is not null")
    return found.groupBy("row", "doc_id").agg(
        F.min(F.when(F.col("whole"), F.col("_license"))).alias("license"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("_license")))).alias("notices"),
    ).drop("row")


def _read_back(windows: Iterator[dict]) -> Iterator[dict]:
    """What the windows of each conversation say. They come in order, and only one is held at a time."""
    for conv_id, own in groupby(windows, lambda w: w["conv_id"]):
        turns_digest, loss_digest = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = chars = 0
        for w in own:
            chars += len(w["text"])
            for role, text in chat.read_turns(w["text"][w["fresh_from"] :]):
                turns_digest.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for target in w["loss"]:
                text = chat.unescape(w["text"][target["start"] : target["end"]])
                loss_digest.update(text.encode())
                loss_chars += len(text)
        yield {
            "conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns_digest.hexdigest(),
            "loss_chars": loss_chars, "loss_sha256": loss_digest.hexdigest(), "formatted_chars": chars,
        }


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation: what is read back from its training windows."""
    made = chat.windows(turns, bpe.default_ranks()).select("conv_id", "at", "text", "fresh_from", "loss")
    counts = {"n_turns": T.LongType(), "turns_sha256": T.StringType(), "loss_chars": T.LongType(), "loss_sha256": T.StringType(), "formatted_chars": T.LongType()}
    schema = T.StructType([made.schema["conv_id"], *(T.StructField(n, t) for n, t in counts.items())])
    arrow = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _read_back(w for batch in batches for w in batch.to_pylist())
        while some := list(islice(found, 1000)):
            yield pa.RecordBatch.from_pylist(some, arrow)

    return made.repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInArrow(read, schema)


def mined_negatives(rows: DataFrame) -> DataFrame:
    """For every hundredth vector and each of its positives: rows of other labels that are close, but not too close."""
    return hard_negatives.mine(rows, F.col("vec_id") % 100 == 0)


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its code, the squared distance to what the code stands for, and the sum of these over its label."""
    vectors = vector_codes.whole_vectors(read_table(spark, tables_dir, "embeddings"), "embedding")
    vectors = stored(vectors.select("vec_id", "label", "embedding"), "whole-vectors")
    books = vector_codes.train(vectors, "embedding", "vec_id")
    found = vector_codes.encode(vectors, "embedding", books).select("vec_id", "label", "_code.*")
    found = stored(found, "vector-codes")
    by_label = found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return found.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 nearest others by inner product."""
    return neighbours.search(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
