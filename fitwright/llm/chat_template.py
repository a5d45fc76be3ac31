"""Format canonical chat turns as training text with a loss mask, and parse it back, using built-in Spark SQL."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    call_function,
    coalesce,
    concat,
    floor,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from fitwright.functions.columns import named
from fitwright.llm.rows import nest_row, unnest_row

PAGE_LENGTH = 1024

INSTRUCTION_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """The control tokens of a chat format. A token's first character must not occur past the start of any token.

    A conversation starts with ``begin``, and each turn's text is wrapped in the ``markers`` of its role. For any other
    role, the role name is wrapped in the first two tokens of ``other`` and the text is terminated by the third.
    """

    begin: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=INSTRUCTION_MARKERS.copy
    )
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self.controls}
        if any(
            len(token) < 2 or "\\" in token or first_chars & set(token[1:])
            for token in self.controls
        ):
            raise ValueError(
                "A control string needs a first character of its own, a second one, and no backslash."
            )

    @property
    def controls(self) -> list[str]:
        return [
            self.begin,
            *self.other,
            *(marker for pair in self.markers.values() for marker in pair),
        ]

    def escape(self, text: Column) -> Column:
        """Put a backslash after the first character of each control string, so that none is left in the text.

        A string that already looks escaped gets one more, which makes this reversible. Nothing else changes.
        """
        return regexp_replace(text, self._control_start(""), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Undo :meth:`escape`."""
        return regexp_replace(text, self._control_start(r"\\"), "$1")

    def render_turn(self, turn: Column) -> Column:
        """Render one turn as escaped text wrapped in its role's markers."""
        role, text = (coalesce(turn[name], lit("")) for name in ("role", "text"))
        role_start, role_end, suffix = map(lit, self.other)
        prefix = concat(role_start, self.escape(role), role_end)
        for name, (opener, closer) in self.markers.items():
            prefix = when(role == name, opener).otherwise(prefix)
            suffix = when(role == name, closer).otherwise(suffix)
        return concat(prefix, self.escape(text), suffix)

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``role`` and ``text`` structs, one per turn."""
        role_start, role_end, turn_end = self.other

        def parse_turn(segment: Column) -> Column:
            role_and_text = _strip_markers(segment, role_start, turn_end)
            role, text = (
                substring_index(role_and_text, role_end, side) for side in (1, -1)
            )
            role = self.unescape(role)
            for name, (opener, closer) in self.markers.items():
                role = when(segment.startswith(opener), name).otherwise(role)
                text = when(
                    segment.startswith(opener), _strip_markers(segment, opener, closer)
                ).otherwise(text)
            return struct(role.alias("role"), self.unescape(text).alias("text"))

        openers = "|".join(
            re.escape(opener) for opener, *_ in (self.other, *self.markers.values())
        )
        return transform(
            F.filter(split(formatted, f"(?={openers})"), lambda _, i: i > 0), parse_turn
        )

    def masked_texts(self, formatted: Column, spans: Column) -> Column:
        """Extract the unescaped text covered by each span of a loss mask.

        Locating a code point scans from the start of the string, so the text is first split into fixed-length pages.
        """

        def extract_span(pages: Column, span: Column) -> Column:
            first, last = (
                floor(offset / PAGE_LENGTH).cast("int")
                for offset in (span.start, span.end)
            )
            page_text = array_join(
                transform(sequence(first, last), lambda page: get(pages, page)), ""
            )
            return self.unescape(
                page_text.substr(span.start % PAGE_LENGTH + 1, span.end - span.start)
            )

        # Wrap the pages in a single-element array so the split is evaluated once, not once per span.
        wrapped_pages = array(
            regexp_extract_all(formatted, lit(f"(?s).{{1,{PAGE_LENGTH}}}"), 0)
        )
        return transform(
            wrapped_pages,
            lambda pages: transform(spans, lambda span: extract_span(pages, span)),
        )[0]

    def _control_start(self, suffix: str) -> str:
        """A pattern for the first character of a control string that may be escaped, and ``consumed`` after it."""
        first_chars = "".join(sorted({re.escape(token[0]) for token in self.controls}))
        tails = "|".join(
            rf"(?<={re.escape(token[0])})\\*+{re.escape(token[1:])}"
            for token in self.controls
        )
        return f"([{first_chars}])(?={tails}){suffix}"


def format_chats(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns: str = "turns",
    train_on_end: bool = False,
) -> DataFrame:
    """Add the ``formatted`` text and its loss mask ``loss_spans``, without a shuffle.

    Each span covers the escaped text of one turn of the trained role, as zero-based, end-exclusive code point offsets.
    With ``train_on_end`` it also covers the closing marker. A null role or text is treated as empty, and an empty text
    has an empty span. An empty turns array yields just ``begin``, and a null one yields null. Duplicate rows and other
    columns are preserved, but existing columns with the output names are overwritten. Very long texts and conversations
    are formatted without truncation in roughly linear time, and need 20 to 55 times their size in task memory.
    """
    opener, closer = template.markers[template.trained_role]

    def build_loss_span(segment: Column, cumulative_length: Column) -> Column:
        turn_end = len(template.begin) + cumulative_length
        start = turn_end - length(segment) + len(opener)
        end = turn_end - (0 if train_on_end else len(closer))
        return when(
            segment.startswith(opener), struct(start.alias("start"), end.alias("end"))
        )

    rendered_df = nest_row(
        conversations,
        segments=transform(named(turns), lambda turn: template.render_turn(turn)),
    )
    lengths = transform("segments", lambda segment: length(segment).cast("long"))
    return unnest_row(
        rendered_df,
        formatted=concat(lit(template.begin), array_join("segments", "")),
        loss_spans=array_compact(
            zip_with(
                "segments",
                _prefix_sums(lengths, array_size("segments")),
                build_loss_span,
            )
        ),
    )


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute the inclusive prefix sums of ``count`` values with a doubling scan (Hillis and Steele, 1986).

    Appending to an accumulator array instead would copy it once per value.
    """

    def scan_step(sums: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(
            sums, lambda total, i: total + coalesce(get(sums, i - offset), lit(0))
        )

    return aggregate(sequence(lit(0), length(F.bin(count)) - 1), values, scan_step)


def _strip_markers(segment: Column, opener: str, closer: str) -> Column:
    return segment.substr(
        lit(len(opener) + 1), length(segment) - len(opener) - len(closer)
    )
