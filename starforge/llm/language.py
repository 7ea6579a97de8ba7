"""Identifies the language of texts by how well each language's sample compresses them.

For every language a zstandard dictionary holds raw text of that language.  A text is
compressed with each dictionary, in blocks so that the dictionary matters to its end, and
belongs to the language that needs the fewest bytes.  When the runner-up needs hardly
more, the text is rejected.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.bytes_of import byte_groups

BLOCK = 4096
UNKNOWN = "und"


def letters(text: Column) -> Column:
    """Lower-cased words of ``text`` with one space for everything between them, so that layout,
    numbers and capitals don't count as language."""
    return F.regexp_replace(F.lower(text), r"\P{L}+", " ")


def passage(text: Column, length: Column) -> Column:
    """``length`` characters of ``text`` from a place chosen by its checksum, or all of a shorter text."""
    return F.substring(text, (F.crc32(text) % F.greatest(F.length(text) - length + 1, F.lit(1))).cast("int") + 1, length)


def learn_languages(labelled: DataFrame, texts: int = 400, size: int = 64_000) -> dict[str, bytes]:
    """A dictionary of at most ``size`` bytes for each value of ``lang`` in ``labelled`` (text, lang).

    About ``texts`` different texts are drawn per language, by a hash of the text.  Only a passage of each comes
    to the driver and into the dictionary, however long the text: all equally long (``size`` over the number of texts, 64 bytes
    at least) and from a place chosen by the text's checksum, so that common openings don't fill it.
    """
    written = labelled.where(F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    different = F.count_distinct(F.xxhash64("text")).alias("different")
    counts = {r["lang"]: r["different"] for r in written.groupBy("lang").agg(different).collect()}
    if not counts:
        return {}
    length = {lang: max(64, size // min(texts, n)) for lang, n in counts.items()}
    by_name = lambda values: F.create_map(*(F.lit(x) for pair in values.items() for x in pair))[F.col("lang")]
    share = by_name({lang: min(1.0, texts / n) for lang, n in counts.items()})
    drawn = written.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000) \
        .select("lang", letters(F.col("text")).alias("text")).select("lang", passage(F.col("text"), by_name(length)).alias("text"))
    by_lang = defaultdict(list)
    for r in drawn.distinct().orderBy("lang", "text").collect():
        by_lang[r["lang"]].append(r["text"].encode()[:length[r["lang"]]])
    return {lang: b"\n".join(found)[:size] for lang, found in sorted(by_lang.items())}


class Compressors:
    def __init__(self, languages: dict[str, bytes], level: int = 3):
        def with_dictionary(raw: bytes):
            data = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=level)
            return zstandard.ZstdCompressor(level=level, dict_data=data, write_content_size=False).compress

        self._compress = [with_dictionary(raw) for raw in languages.values()]

    def sizes(self, text: memoryview) -> list[int]:
        """Compressed bytes of the whole ``text`` for each language."""
        blocks = [text[i:i + BLOCK] for i in range(0, len(text), BLOCK)]
        return [sum(len(compress(b)) for b in blocks) for compress in self._compress]


def language_of(text: Column, languages: dict[str, bytes], min_margin: float = 0.002) -> Column:
    """``lang_pred``, ``score`` and ``rejected`` of a text, as one struct.

    ``lang_pred`` is the best language, ``und`` when the text is null or has no letter, or when no
    language was learned.  ``score`` is its share of the likelihood, taking every saved bit for a
    factor of two (0 for ``und``).  ``rejected`` holds for ``und`` and where the second language
    needs less than ``min_margin`` more bytes than the best.
    """
    names, schema = list(languages), pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])
    kept: list[Compressors] = []  # of this Python worker

    def identify(texts: pa.Array) -> pa.Array:
        compressors = kept[0] if kept else Compressors(languages)
        kept[:] = [compressors]
        found = []
        for lo, hi, data, offsets in byte_groups(texts):
            data = memoryview(np.ascontiguousarray(data))
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                if end - start < 2 and data[start:end] in (b"", b" ") or not names:
                    found.append((UNKNOWN, 0.0, True))
                    continue
                sizes = np.array(compressors.sizes(data[start:end]))
                best = int(sizes.argmin())
                share = float(1 / np.exp2(np.maximum(-1000.0, -8.0 * (sizes - sizes[best]))).sum())
                narrow = len(names) > 1 and bool(np.partition(sizes, 1)[1] < sizes[best] * (1 + min_margin))
                found.append((names[best], share, narrow))
        columns = [pa.array(c, k.type) for c, k in zip(zip(*found), schema)] if found else [pa.array([], k.type) for k in schema]
        return pa.StructArray.from_arrays(columns, fields=list(schema))

    return F.arrow_udf(identify, "lang_pred string, score double, rejected boolean")(letters(text))


def identify_languages(
    docs: DataFrame, languages: dict[str, bytes], min_margin: float = 0.002, text_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` of every row of ``docs``; see ``language_of``."""
    return docs.select(F.col(id_col).alias("doc_id"), language_of(F.col(text_col), languages, min_margin).alias("found")).select(
        "doc_id", "found.*")
