"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary made of sample text. A document is compressed
with every dictionary and assigned the language with the smallest output. The prediction is rejected
if the runner-up is nearly as small, as happens with junk, mixed-language text and unknown languages.
"""

import math
from collections.abc import Callable, Mapping
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthline.functions.workers import shipped
from monthline.llm.rows import evaluate_once, for_each_value, pack_rows, unpack_rows

UNDETERMINED = "und"
SAMPLE_DOCS = 256
EXCERPT_CHARS = 256
MAX_LANGUAGES = 500
# Pre-sample input partitions in this many buckets, so no task receives all rows of a language.
SAMPLE_BUCKETS = 1_024
MIN_MARGIN = 0.01
COMPRESSION_LEVEL = 6
# Compress in chunks. Otherwise a long text would mostly match itself instead of the dictionary.
CHUNK_BYTES = 1_024
# Pad chunks because Zstandard leaves tiny inputs uncompressed and skips matching in the last bytes.
PADDING = bytes(32)

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


def train_dictionaries(
    docs: DataFrame, sample_docs: int = SAMPLE_DOCS, excerpt_chars: int = EXCERPT_CHARS
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang`` from a bounded sample of excerpts.

    A hash selects ``sample_docs`` rows per language and an excerpt of ``excerpt_chars`` from each,
    so the result is independent of row order. Excerpts are deduplicated. Rows whose language is
    null or ``und``, or whose text has no letters, are ignored.
    """
    labelled = docs.filter(
        (F.col("lang") != UNDETERMINED) & F.col("text").rlike(r"\p{L}")
    )
    row_hash = F.xxhash64("doc_id", "text")
    offset = F.pmod(
        row_hash, F.greatest(F.length("text") - excerpt_chars, F.lit(1))
    ).cast("int")
    excerpts = labelled.select(
        "lang",
        row_hash.alias("lot"),
        F.substring("text", offset + 1, excerpt_chars).alias("excerpt"),
    )
    sample = excerpts.withColumn("pool", F.spark_partition_id() % SAMPLE_BUCKETS)
    for partition_cols in (["lang", "pool"], ["lang"]):
        row_number = F.row_number().over(
            Window.partitionBy(partition_cols).orderBy("lot")
        )
        sample = sample.withColumn("draw", row_number).filter(
            F.col("draw") <= sample_docs
        )
    languages = (
        sample.groupBy("lang").agg(F.collect_set("excerpt")).take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return {
        lang: _normalise_text(" ".join(sorted(texts)))
        for lang, texts in sorted(languages)
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to each row, based only on its full text.

    The score is a margin from 0 to 1: the fraction of compressed bytes that the best language saves
    over the runner-up. With a single language, the baseline is compression without a dictionary.
    Predictions with a margin below ``min_margin`` are still returned but flagged as rejected. Ties
    are broken alphabetically.

    Text that is null or has no letters is ``und``, scores 0 and is rejected. If there are no
    dictionaries, all other text is also ``und`` but not rejected. Duplicate rows get the same result.
    """
    predict_udf = for_each_value(
        partial(_make_classifier, dict(dictionaries), min_margin), _PREDICTION_TYPE
    )
    packed = pack_rows(docs, answer=predict_udf(F.make_valid_utf8("text")))
    predictions = packed.select("row", evaluate_once(answer=F.col("answer")))
    return unpack_rows(
        predictions, **{name: F.col("answer")[name] for name in _PREDICTION_TYPE.names}
    )


def _normalise_text(text: str) -> bytes:
    return f" {text.lower()} ".encode()


@shipped
def _make_classifier(dictionaries: Mapping[str, bytes], min_margin: float) -> Callable:
    compressors = {
        lang: _make_compressor(content) for lang, content in dictionaries.items()
    }
    baseline_compressor = _make_compressor(b"")

    def classify(text: str | None) -> tuple[str, float, bool]:
        has_letters = any(map(str.isalpha, text or ""))
        if not (has_letters and compressors):
            return UNDETERMINED, 0.0, not has_letters
        data = _normalise_text(text)
        chunk_size = math.ceil(len(data) / math.ceil(len(data) / CHUNK_BYTES))
        chunks = [
            data[start : start + chunk_size] + PADDING
            for start in range(0, len(data), chunk_size)
        ]
        sizes = sorted(
            (_compressed_size(chunks, compress), lang)
            for lang, compress in compressors.items()
        )
        runner_up_size = (
            sizes[1][0]
            if len(sizes) > 1
            else _compressed_size(chunks, baseline_compressor)
        )
        margin = max(0.0, 1 - sizes[0][0] / runner_up_size)
        return sizes[0][1], margin, margin < min_margin

    return classify


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dictionary, write_content_size=False
    ).compress


def _compressed_size(chunks: list[bytes], compress: Callable[[bytes], bytes]) -> int:
    """Return the total compressed size in bytes, excluding frame headers."""
    return sum(map(len, map(compress, chunks))) - len(chunks) * len(compress(b""))
