"""Normalize chat records with mixed layouts into canonical turns, using schema fingerprints.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``. It selects a declarative
:class:`Layout`, which maps fields to roles and texts. Only paths referenced by a layout are hashed, so metadata and
field order do not affect the fingerprint. This module uses only built-in Spark SQL functions.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_prepend,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    from_json,
    is_variant_null,
    lit,
    map_entries,
    octet_length,
    sha2,
    sort_array,
    struct,
    to_variant_object,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, StringType, VariantType

from fitwright.functions.columns import constant, named
from fitwright.llm.rows import nest_row, unnest_row

# Spark's fast JSON parser treats a record as malformed if it contains a string longer than this.
MAX_FAST_PARSE_LENGTH = 20_000_000


@dataclass(frozen=True)
class TurnSpec:
    """Builds one fixed-role turn by joining the non-empty ``fields`` with blank lines, or none if all are missing."""

    role: str
    fields: tuple[str, ...]

    @property
    def paths(self) -> set[str]:
        return set(self.fields)

    def turns(self, record: Column) -> Column:
        texts = [_get_text_field(record, name) for name in self.fields]
        turn = _turn_struct(
            lit(self.role), array_join(array_remove(array(*texts), ""), "\n\n")
        )
        return array_repeat(turn, coalesce(*texts).isNotNull().cast("int"))


@dataclass(frozen=True)
class MessageListSpec:
    """Builds one turn per element of the array field ``items``. ``aliases`` maps source roles to canonical roles."""

    items: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> set[str]:
        return {
            self.items,
            f"{self.items}[].{self.role}",
            f"{self.items}[].{self.text}",
        }

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _get_text_field(message, self.role)
            canonical_role = try_element_at(
                constant(dict(self.aliases), "map<string, string>"), role
            )
            return _turn_struct(
                coalesce(canonical_role, role), _get_text_field(message, self.text)
            )

        return transform(_get_array_field(record, f"$.{self.items}"), to_turn)


@dataclass(frozen=True)
class ExchangeListSpec:
    """Applies ``steps`` to each element of the array field ``items``, such as a history of prompts and responses."""

    items: str
    steps: tuple[TurnSpec, ...]

    @property
    def paths(self) -> set[str]:
        return {self.items} | {
            f"{self.items}[].{path}" for step in self.steps for path in step.paths
        }

    def turns(self, record: Column) -> Column:
        items = _get_array_field(record, f"$.{self.items}")
        return flatten(
            transform(
                items, lambda item: concat(*[step.turns(item) for step in self.steps])
            )
        )


@dataclass(frozen=True)
class Layout:
    """A chat schema. Records match if they have all ``required`` paths and no other known path outside ``steps``."""

    name: str
    required: tuple[str, ...]
    steps: tuple[TurnSpec | MessageListSpec | ExchangeListSpec, ...]

    @classmethod
    def of_messages(
        cls, name: str, messages: MessageListSpec, *leading_turns: TurnSpec
    ) -> "Layout":
        """Create a message list layout. Role and text must each occur in a message, so other lists don't match."""
        return cls(name, tuple(sorted(messages.paths)), (*leading_turns, messages))

    @property
    def paths(self) -> set[str]:
        return set(self.required).union(*[step.paths for step in self.steps])

    def fingerprints(self) -> Iterator[str]:
        """Yield one fingerprint for each subset of the optional paths."""
        optional = self.paths - set(self.required)
        for count in range(len(optional) + 1):
            for subset in combinations(optional, count):
                yield sha256(
                    "\n".join(sorted([*self.required, *subset])).encode()
                ).hexdigest()


SYSTEM = TurnSpec("system", ("system",))
PROMPT = TurnSpec("user", ("prompt",))
RESPONSE = TurnSpec("assistant", ("response",))
ROLE_ALIASES = {"human": "user", "gpt": "assistant", "bot": "assistant"}

LAYOUTS = (
    Layout.of_messages("turns", MessageListSpec("turns", "role", "text"), SYSTEM),
    Layout.of_messages(
        "messages", MessageListSpec("messages", "role", "content"), SYSTEM
    ),
    Layout.of_messages(
        "speakers",
        MessageListSpec("conversations", "from", "value", ROLE_ALIASES),
        SYSTEM,
    ),
    Layout(
        "response",
        ("prompt", "response"),
        (SYSTEM, ExchangeListSpec("history", (PROMPT, RESPONSE)), PROMPT, RESPONSE),
    ),
    Layout(
        "completion",
        ("prompt", "completion"),
        (SYSTEM, PROMPT, TurnSpec("assistant", ("completion",))),
    ),
    Layout(
        "instruction",
        ("instruction", "output"),
        (
            SYSTEM,
            TurnSpec("user", ("instruction", "input")),
            TurnSpec("assistant", ("output",)),
        ),
    ),
    Layout(
        "instruction_in_context",
        ("instruction", "response"),
        (SYSTEM, TurnSpec("user", ("instruction", "context")), RESPONSE),
    ),
    Layout(
        "question",
        ("question", "answer"),
        (
            SYSTEM,
            TurnSpec("user", ("context", "question")),
            TurnSpec("assistant", ("answer",)),
        ),
    ),
)


def aggregate_turns(
    df: DataFrame,
    key: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Aggregate turn rows into one row per conversation, with ``conv_id`` and a ``record`` in the ``turns`` layout.

    Turns are sorted by ``order_col`` (nulls last), then by role and text; duplicates are kept. Rows with a null key
    form one conversation, and other columns are ignored. Each conversation is collected into a single value. If that
    could be too large, set ``turns_per_part`` to split at multiples of that turn number and add a ``part`` column.
    """
    group_keys = [named(key).alias("conv_id")]
    if turns_per_part:
        group_keys.append(floor(named(order_col) / turns_per_part).alias("part"))
    entry = struct(
        named(order_col).isNull(),
        named(order_col),
        _turn_struct(named(role_col), named(text_col)).alias("said"),
    )
    conversations = df.groupBy(*group_keys).agg(
        sort_array(collect_list(entry)).alias("record")
    )
    return conversations.withColumn("record", struct(col("record.said").alias("turns")))


def normalize_turns(
    df: DataFrame, record_col: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` (an array of ``role`` and ``text`` structs) without a shuffle.

    ``record_col`` holds a JSON string, a struct or a variant. Null fields are treated as missing, and a missing role
    or text becomes an empty string. A text may also be an array of parts that each have a ``text`` field. The first
    matching layout is used. Null, malformed and unrecognized records are kept with null ``layout`` and ``turns``, so
    that they can be quarantined. Duplicate rows and other columns are preserved, except that the new columns overwrite
    existing columns with the same name.

    Very long texts are not truncated. A record over the 128 MiB variant limit fails the job instead of being dropped.
    """
    known_paths = sorted(set().union(*[layout.paths for layout in layouts]))
    depth = 1 + max(path.count(".") for path in known_paths)
    parsed = nest_row(
        df, value=_as_variant(named(record_col), df.schema[record_col].dataType)
    )
    paths = array_intersect(
        constant(known_paths, "array<string>"), field_paths(col("value"), depth)
    )
    fingerprinted = parsed.withColumn(
        "fingerprint", sha2(array_join(sort_array(paths), "\n"), 256)
    )
    layout_matches = [
        col("fingerprint").isin(list(layout.fingerprints())) for layout in layouts
    ]
    layout_turns = [
        concat(*[step.turns(col("value")) for step in layout.steps])
        for layout in layouts
    ]
    return unnest_row(
        fingerprinted,
        fingerprint=col("fingerprint"),
        layout=coalesce(
            *[
                when(is_match, layout.name)
                for is_match, layout in zip(layout_matches, layouts)
            ]
        ),
        turns=coalesce(
            *[
                when(is_match, turns)
                for is_match, turns in zip(layout_matches, layout_turns)
            ]
        ),
    )


def field_paths(value: Column, depth: int) -> Column:
    """Return the distinct paths of a variant object's non-null fields, up to ``depth`` levels. ``[]`` marks arrays."""

    def get_entry_paths(entry: Column) -> Column:
        if depth == 1:
            return array(entry.key)
        items = try_variant_get(entry.value, "$", "array<variant>")
        subpaths = flatten(
            transform(
                coalesce(items, array(entry.value)), lambda x: field_paths(x, depth - 1)
            )
        )
        prefix = concat(entry.key, when(items.isNull(), ".").otherwise("[]."))
        return array_prepend(
            transform(array_distinct(subpaths), lambda path: concat(prefix, path)),
            entry.key,
        )

    entries = map_entries(try_variant_get(value, "$", "map<string, variant>"))
    non_null_entries = F.filter(
        entries, lambda entry: entry.value.isNotNull() & ~is_variant_null(entry.value)
    )
    return coalesce(flatten(transform(non_null_entries, get_entry_paths)), array())


def _as_variant(record: Column, data_type: DataType) -> Column:
    if isinstance(data_type, VariantType):
        return record
    if not isinstance(data_type, StringType):
        return to_variant_object(record)
    fields = from_json(record, "map<string, variant>", {"maxStringLen": str(2**31 - 1)})
    is_long = octet_length(record) > MAX_FAST_PARSE_LENGTH
    return when(is_long, to_variant_object(fields)).otherwise(try_parse_json(record))


def _get_array_field(record: Column, path: str) -> Column:
    return coalesce(try_variant_get(record, path, "array<variant>"), array())


def _get_text_field(record: Column, name: str) -> Column:
    parts = try_variant_get(record, f"$.{name}", "array<variant>")
    joined = array_join(
        transform(parts, lambda part: try_variant_get(part, "$.text", "string")), ""
    )
    return coalesce(joined, try_variant_get(record, f"$.{name}", "string"))


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )
