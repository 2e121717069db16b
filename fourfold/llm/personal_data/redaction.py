"""Detect and redact PII spans in each document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    decode,
    encode,
    format_string,
    get,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from fourfold.llm.expressions import let_bind, make_struct, prefix_scan, text_or_empty
from fourfold.llm.frames import with_struct_fields, with_text
from fourfold.llm.personal_data.candidates import PII_KINDS, generate_candidates
from fourfold.llm.personal_data.model import SpanModel

_UTF32_BE_BOM = b"\x00\x00\xfe\xff"


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add `spans`: structs of `kind`, `start` and exclusive `end` in code points, and `is_proven`.

    Format-validated spans are always kept, even if they overlap. A span predicted by the model is
    dropped if another span contains it. Spans are sorted by start, then by kind in `PII_KINDS` order.
    Rows are processed independently, so null and duplicate ids have no effect. Null text has no spans.
    """
    return with_struct_fields(
        docs, struct(_detect_spans(text_or_empty(), model)), ["spans"]
    )


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span detected by `find_personal_data` with a placeholder such as `[EMAIL]`.

    Overlapping spans are merged and labelled with the first span's kind. All rows and columns are
    preserved, and text without spans, including null, is unchanged.
    """
    text = col("text")
    redacted = let_bind(
        _detect_spans(text_or_empty(), model),
        lambda spans: when(size(spans) > 0, _redact_spans(text, spans)).otherwise(text),
    )
    return with_text(docs, redacted)


def _detect_spans(text: Column, model: SpanModel) -> Column:
    def drop_nested_predictions(spans: Column) -> Column:
        return let_bind(
            prefix_scan(spans.end, greatest),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: ~span.is_guess
                | (i == 0)
                | (get(max_ends, i - 1) < span.end),
            ),
        )

    accepted_spans = transform(
        F.filter(generate_candidates(text), model.accepts),
        lambda span: make_struct(
            start=span.start,
            order=-span.end,
            is_guess=~span.is_proven,
            kind=span.kind,
            end=span.end,
        ),
    )
    selected_spans = transform(
        let_bind(sort_array(accepted_spans), drop_nested_predictions),
        lambda span: make_struct(
            start=span.start, kind=span.kind, end=span.end, is_proven=~span.is_guess
        ),
    )
    return transform(
        sort_array(selected_spans),
        lambda span: span.withField("kind", get(lit(list(PII_KINDS)), span.kind)),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing the text as UTF-32 for constant-time code point indexing."""

    def build_redacted_text(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    lit(_UTF32_BE_BOM),
                    utf32_bytes.substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def redact_segment(span: Column, i: Column) -> Column:
            previous_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = format_string("[%s]", upper(span.kind))
            return when(
                span.start >= previous_end,
                concat(slice_text(previous_end, span.start), placeholder),
            )

        return concat(
            array_join(transform(spans, redact_segment), ""),
            slice_text(array_max(max_ends), length(text)),
        )

    bindings = make_struct(
        wide=encode(text, "UTF-32"), reach=prefix_scan(spans.end, greatest)
    )
    return let_bind(
        bindings, lambda bound: build_redacted_text(bound.wide, bound.reach)
    )
