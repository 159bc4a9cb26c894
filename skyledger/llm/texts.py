"""Arrow helpers for processing whole texts on executors in size-bounded chunks."""

from __future__ import annotations

import pickle
import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.arrays import lengths_to_offsets, slices_by_weight

# Target bytes of text per chunk, independent of Spark's Arrow batch size.
CHUNK_BYTES = 2 * 2**20


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``compute`` to each chunk of a text column (see :func:`iter_text_chunks`)."""

    @F.arrow_udf(result_type)
    def apply_to_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(chunk) for chunk in iter_text_chunks(texts)])

    return apply_to_chunks


def make_broadcast_text_udf(
    spark: SparkSession, compute: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Like :func:`make_text_udf`, but broadcast ``compute`` so each executor fetches its bounded-size model once."""
    broadcast_compute = share(spark, compute)
    return make_text_udf(lambda texts: broadcast_compute.value(texts), result_type)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast ``model`` using cloudpickle to include its class definitions, which a plain broadcast omits."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about ``CHUNK_BYTES`` without splitting any text. Nulls become empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    for row_slice in slices_by_weight(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
        # Copy the slice, because some Arrow string functions misread a slice that has been cast.
        yield pa.concat_arrays([texts[row_slice]])
    # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of non-empty words and each text's offsets into it."""
    tokens = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_non_empty),
        lengths_to_offsets(is_non_empty)[tokens.offsets.to_numpy()],
    )


def join_words(words: pa.Array, word_offsets: np.ndarray) -> pa.Array:
    """Rebuild texts from the output of :func:`split_words`, joining words with a single space."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(word_offsets, words), pa.scalar(" ", words.type)
    )


def fold(texts: pa.Array, categories: str) -> list[str]:
    """Normalize to NFKC, casefold, and replace characters outside the major Unicode ``categories`` with spaces."""
    decoded = (
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    )
    folded = [unicodedata.normalize("NFKC", text).casefold() for text in decoded]
    codes = code_points("".join(folded))
    lookup = np.zeros(codes.max(initial=0) + 1, codes.dtype)
    lookup[codes] = ord(" ")
    allowed = [
        code
        for code in np.flatnonzero(lookup).tolist()
        if unicodedata.category(chr(code))[0] in categories
    ]
    lookup[allowed] = allowed
    joined = lookup.take(codes).tobytes().decode("utf-32-le")
    return [
        joined[start:stop]
        for start, stop in pairwise(
            lengths_to_offsets([len(text) for text in folded]).tolist()
        )
    ]


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text`` as a uint32 array."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
