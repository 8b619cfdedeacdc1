"""Replace PII in text with keyed, format-preserving pseudonyms.

Card and bank account numbers, social security and phone numbers, IPv4 addresses, dates, email
addresses and labelled access tokens are validated, then permuted within the values their format
allows. A pseudonym depends only on the key and the value. The mapping is therefore consistent
across documents, tasks and runs, distinct values stay distinct, and no shuffle or lookup table is
needed.

Anyone with the key can reverse the mapping, so protect it as carefully as the original data.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, when

from punchcard.llm.documents import (
    text_or_empty,
    temp_column_name,
    configure_arrow_batch_size,
    with_text,
)
from punchcard.llm.feistel import FeistelCipher
from punchcard.llm.pii_formats import FORMATS

# Prefilter: every PII format contains one of these characters, and none spans multiple lines.
_PII_HINT_PATTERN = re.compile("[0-9@]")
_GROUP_END_PATTERN = re.compile(r"\w(?=\W)")
_FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_FINDING_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
)


def pseudonymise(
    docs: DataFrame,
    key: bytes,
    findings_column: str | None = None,
    backwards: bool = False,
) -> DataFrame:
    """Replace the PII in each row's full text with pseudonyms.

    Null texts and texts without PII are unchanged. Each row's result depends only on its text.
    Other columns pass through, except ``n_chars``, which is updated to match. If given,
    ``findings_column`` holds each pseudonym's ``kind`` and its ``start`` and ``end`` as 0-based
    code point offsets in the new text. Empty input returns no rows.

    Set ``backwards`` to restore the original values. Dates are restored to the same day, but their
    formatting may differ if the pseudonym changed the width of a field.
    """
    configure_arrow_batch_size(docs.sparkSession)
    temp_col = temp_column_name()
    pseudonymised = docs.withColumn(
        temp_col, _pseudonymise_column(FeistelCipher(key, backwards))
    )
    result = with_text(pseudonymised, coalesce(col(temp_col)["text"], "text"))
    if findings_column:
        findings = coalesce(col(temp_col)["findings"], array())
        result = result.withColumn(findings_column, findings)
    return result.drop(temp_col)


def pseudonymise_text(
    text: str, cipher: FeistelCipher
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the pseudonymised text and the ``(kind, start, end)`` of each replacement."""
    parts = []
    findings = []
    input_offset = 0
    output_offset = 0
    for start, end, kind, pseudonym in sorted(_iter_replacements(text, cipher)):
        parts += [text[input_offset:start], pseudonym]
        output_offset += start - input_offset + len(pseudonym)
        findings.append((kind, output_offset - len(pseudonym), output_offset))
        input_offset = end
    return "".join([*parts, text[input_offset:]]), findings


def _pseudonymise_column(cipher: FeistelCipher) -> Column:
    """Return a struct of the new ``text`` and ``findings``, or null if the text cannot contain PII."""
    result_type = pa.struct(
        {"text": pa.string(), "findings": pa.list_(_FINDING_ARROW_TYPE)}
    )

    @arrow_udf(f"text string, findings {_FINDINGS_SCHEMA}")
    def pseudonymise_batch(texts: pa.Array) -> pa.Array:
        results = (
            pseudonymise_text(text.as_py(), cipher) if text.is_valid else None
            for text in texts
        )
        return pa.array(results, result_type, size=len(texts))

    return pseudonymise_batch(
        when(col("text").rlike(_PII_HINT_PATTERN.pattern), text_or_empty())
    )


def _iter_replacements(
    text: str, cipher: FeistelCipher
) -> Iterator[tuple[int, int, str, str]]:
    offset = 0
    for line in text.split("\n"):
        if _PII_HINT_PATTERN.search(line):
            for start, end, kind, pseudonym in _resolve_overlaps(
                list(_find_candidates(line, cipher))
            ):
                yield offset + start, offset + end, kind, pseudonym
        offset += len(line) + 1


def _find_candidates(
    line: str, cipher: FeistelCipher
) -> Iterator[tuple[int, int, str, str]]:
    """Yield every valid PII match in a line, including overlapping ones, in ``FORMATS`` order."""
    for kind, pattern, replace, open_ended in FORMATS:
        position = 0
        while longest_match := pattern.search(line, position):
            start, position = longest_match.start(), longest_match.start() + 1
            boundaries = (
                _GROUP_END_PATTERN.finditer(line, *longest_match.span())
                if open_ended
                else ()
            )
            for match in (
                longest_match,
                *(
                    pattern.fullmatch(line, start, boundary.end())
                    for boundary in boundaries
                ),
            ):
                if match and (pseudonym := replace(match, cipher)):
                    yield *match.span(
                        pattern.groupindex.get("value", 0)
                    ), kind, pseudonym


def _resolve_overlaps(candidates: list[tuple[int, int, str, str]]) -> Iterator[tuple]:
    """Yield the non-overlapping matches that cover the most alphanumeric characters.

    Uses weighted interval scheduling. Ties favour more matches, then earlier formats.
    """
    candidates.sort(key=lambda candidate: candidate[1])
    ends = [end for _, end, _, _ in candidates]
    # best[i] holds the optimal score for the first i candidates and its matches as a linked list.
    best = [((0, 0), None)]
    for candidate in candidates:
        start, _, _, pseudonym = candidate
        (covered_chars, match_count), selected = best[bisect_right(ends, start)]
        score = covered_chars + sum(map(str.isalnum, pseudonym)), match_count + 1
        best.append((score, (candidate, selected)) if score > best[-1][0] else best[-1])
    _, selected = best[-1]
    while selected:
        candidate, selected = selected
        yield candidate
