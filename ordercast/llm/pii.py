"""Replace personally identifiable information (PII) with format-preserving pseudonyms.

Validated numbers, dates, addresses and access keys are permuted within their format using a secret
key. The same value maps to the same pseudonym across documents and runs, with no lookup table or
shuffle. Anyone with the key can reverse the mapping: this is pseudonymisation, not anonymisation.
"""

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ordercast.llm.batches import prepare_workers
from ordercast.llm.feistel import FeistelPermutation
from ordercast.llm.pii_formats import CANDIDATE_PATTERN, PII_FORMATS, MAX_OVERLAP

RESULT_TYPE = "text string, findings array<struct<kind: string, start: int, end: int>>"

# Every PII type contains one of these characters, and most lines contain none.
_PII_PREFILTER = re.compile("[0-9@]")


def pseudonymise(
    docs: DataFrame, key: bytes, *, findings: str | None = None
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms, leaving all other text and columns unchanged.

    If ``findings`` is given, that column is added or overwritten with the ``kind``, ``start`` and
    ``end`` of each pseudonym in the new text (0-based code point offsets, end exclusive). A null
    text stays null and has no findings. Rows are processed independently, including duplicates.
    Texts are never truncated, and empty input returns no rows.
    """
    return _permute_texts(docs, FeistelPermutation(key), findings)


def depseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymise``. Only the zero-padding of days and months may not round-trip."""
    return _permute_texts(docs, FeistelPermutation(key, step=-1), None)


def permute_text(
    text: str, permutation: FeistelPermutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with valid PII values permuted, and each replacement's (kind, start, end)."""
    parts, findings = [], []
    input_pos = output_pos = line_end = 0
    while prefilter_match := _PII_PREFILTER.search(text, line_end):
        search_pos = text.rfind("\n", line_end, prefilter_match.start()) + 1
        line_end = text.find("\n", prefilter_match.end()) % (len(text) + 1)
        while match := CANDIDATE_PATTERN.search(text, search_pos, line_end):
            replacement = PII_FORMATS[match.lastgroup][1](match[0], permutation)
            if replacement is None:
                search_pos = max(match.start() + 1, match.end() - MAX_OVERLAP)
                continue
            start = output_pos + match.start() - input_pos
            parts += [text[input_pos : match.start()], replacement]
            output_pos = start + len(replacement)
            findings.append((match.lastgroup, start, output_pos))
            search_pos = input_pos = match.end()
    return "".join([*parts, text[input_pos:]]), findings


def _permute_texts(
    docs: DataFrame, permutation: FeistelPermutation, findings: str | None
) -> DataFrame:
    if not permutation.key:
        raise ValueError("the key must not be empty")
    prepare_workers(docs.sparkSession)
    changes = _changes(make_valid_utf8("text"), permutation)
    columns = {"text": coalesce(changes["text"], "text")}
    return docs.withColumns(
        columns | ({findings: changes["findings"]} if findings else {})
    )


def _changes(text: Column, permutation: FeistelPermutation) -> Column:
    """Return a struct of the new text and its findings. The text is null if no PII was found."""
    result_type = StructType.fromDDL(RESULT_TYPE)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def permute_texts(texts: pa.Array) -> pa.Array:
        results = [(None, [])] * len(texts)
        may_contain_pii = pc.match_substring_regex(texts, _PII_PREFILTER.pattern)
        for row_idx in pc.indices_nonzero(may_contain_pii).to_pylist():
            new_text, findings = permute_text(texts[row_idx].as_py(), permutation)
            if findings:
                results[row_idx] = new_text, findings
        return pa.array(results, arrow_type)

    return permute_texts(text)
