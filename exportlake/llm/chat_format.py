r"""Format conversations with varying schemas as training text with a loss mask, using only built-in functions.

Datasets store conversations as prompt/completion pairs, instruction/output pairs or message lists.
The nested field paths of each JSON record are hashed to a schema fingerprint, which selects the
`Layout` used to extract its turns. This does not require a shuffle.

The chat template is `<|im_start|>role\ntext<|im_end|>\n` per turn. In text, `<|` is escaped as `<\|`, and any
run of backslashes between `<` and `|` gets an extra backslash. This prevents special token injection, is
reversible, and leaves all other text unchanged. Roles are URL-encoded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    flatten,
    floor,
    get,
    greatest,
    isnull,
    lit,
    log2,
    map_entries,
    map_keys,
    octet_length,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from exportlake.llm.columns import let, text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


@dataclass(frozen=True)
class TurnSpec:
    """Extract one turn for `role` from the dotted `path`, appending any text at the `addition` path.

    An `optional` turn is omitted if its text is missing or empty.
    """

    role: str
    path: str
    addition: str | None = None
    optional: bool = False

    def required_paths(self) -> set[str]:
        return set() if self.optional else {self.path}

    def optional_paths(self) -> set[str]:
        return {self.path, self.addition or self.path} - self.required_paths()

    def turns(self, record: Column) -> Column:
        text = _extract_text(record, self.path)
        if self.addition:
            text = concat_ws(
                "\n\n",
                text,
                array_remove(array(_extract_text(record, self.addition)), ""),
            )
        turns = array(struct(lit(self.role).alias("role"), text.alias("text")))
        return F.filter(turns, lambda turn: turn.text != "") if self.optional else turns


@dataclass(frozen=True)
class MessageListSpec:
    """Extract one turn per message in the array at `path`. `roles` maps role names; unmapped ones pass through."""

    path: str
    role_field: str
    text_field: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> set[str]:
        return {f"{self.path}[].{self.role_field}", f"{self.path}[].{self.text_field}"}

    def optional_paths(self) -> set[str]:
        return set()

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            source_role = try_variant_get(message, f"$.{self.role_field}", "string")
            mapped_roles = (
                when(source_role == name, role) for name, role in self.roles.items()
            )
            role = coalesce(*mapped_roles, source_role, lit(""))
            return struct(
                role.alias("role"),
                _extract_text(message, self.text_field).alias("text"),
            )

        return transform(
            try_variant_get(record, f"$.{self.path}", "array<variant>"), to_turn
        )


@dataclass(frozen=True)
class Layout:
    """A mapping from a record schema to turns. Records may also contain the `ignored` paths of other layouts."""

    name: str
    parts: Sequence[TurnSpec | MessageListSpec]
    ignored: Sequence[str] = ()

    def required_paths(self) -> set[str]:
        return {path for part in self.parts for path in part.required_paths()}

    def fingerprints(self, discriminator_paths: set[str]) -> Iterator[str]:
        """Yield a fingerprint for each combination of `discriminator_paths` that is valid for this layout."""
        allowed_paths = {
            *self.ignored,
            *(path for part in self.parts for path in part.optional_paths()),
        }
        extra_paths = allowed_paths & discriminator_paths
        for subset_size in range(len(extra_paths) + 1):
            for subset in combinations(extra_paths, subset_size):
                paths = sorted(self.required_paths().union(subset))
                yield hashlib.sha256("\n".join(paths).encode()).hexdigest()

    def turns(self, record: Column) -> Column:
        return concat(*(part.turns(record) for part in self.parts))


# Field names commonly used by public instruction and chat datasets.
_SYSTEM_TURN = TurnSpec("system", "system", optional=True)
LAYOUTS = (
    Layout(
        "messages",
        [_SYSTEM_TURN, MessageListSpec("messages", "role", "content")],
        ignored=["prompt"],
    ),
    Layout(
        "conversations",
        [
            _SYSTEM_TURN,
            MessageListSpec(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ],
    ),
    Layout(
        "instruction_output",
        [
            _SYSTEM_TURN,
            TurnSpec("user", "instruction", "input"),
            TurnSpec("assistant", "output"),
        ],
    ),
    Layout(
        "instruction_response",
        [
            _SYSTEM_TURN,
            TurnSpec("user", "instruction", "context"),
            TurnSpec("assistant", "response"),
        ],
    ),
    Layout(
        "prompt_completion",
        [_SYSTEM_TURN, TurnSpec("user", "prompt"), TurnSpec("assistant", "completion")],
    ),
    Layout(
        "prompt_response",
        [_SYSTEM_TURN, TurnSpec("user", "prompt"), TurnSpec("assistant", "response")],
    ),
    Layout(
        "question_answer",
        [_SYSTEM_TURN, TurnSpec("user", "question"), TurnSpec("assistant", "answer")],
    ),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse each JSON `record`, returning `conv_id`, `fingerprint`, `layout` and `turns` (`role`, `text` structs).

    Fingerprints include only paths required by some layout, so extra fields and field order do not
    matter. There is no fallback: `layout` and `turns` are null if the record is null, is not a JSON object,
    or has an unknown fingerprint. Use `profile_schemas` to inspect such records.

    Null roles and texts become empty strings, and multipart content is concatenated from its `text` fields.
    Each input row produces one output row, including duplicates and null IDs. Conversation length is limited
    only by the maximum size of a single value. Other columns are ignored, and empty input gives empty output.
    """
    discriminator_paths = {
        path for layout in layouts for path in layout.required_paths()
    }
    layout_names = {}
    for layout in layouts:
        for fingerprint in layout.fingerprints(discriminator_paths):
            if layout_names.setdefault(fingerprint, layout.name) != layout.name:
                raise ValueError(
                    f"The layouts {layout_names[fingerprint]} and {layout.name} cannot be told apart."
                )

    def extract_turns(record: Column) -> Column:
        return coalesce(
            *(
                when(col("layout") == candidate.name, candidate.turns(record))
                for candidate in layouts
            )
        )

    paths = _extract_field_paths(
        col("parsed"), depth=1 + max(path.count(".") for path in discriminator_paths)
    )
    matched_paths = array_sort(array_intersect(lit(sorted(discriminator_paths)), paths))
    layout_lookup = create_map(
        *(lit(text) for pair in layout_names.items() for text in pair)
    )
    return (
        records.select(
            "conv_id", try_parse_json(col("record").cast("string")).alias("parsed")
        )
        .withColumn("fingerprint", sha2(array_join(matched_paths, "\n"), 256))
        .withColumn("layout", try_element_at(layout_lookup, col("fingerprint")))
        .select(
            "conv_id",
            "fingerprint",
            "layout",
            let(col("parsed"), extract_turns).alias("turns"),
        )
    )


def profile_schemas(records: DataFrame, depth: int = 3) -> DataFrame:
    """Return each distinct set of nested field `paths` in `record` with its `count`, to help define new layouts."""
    paths = _extract_field_paths(try_parse_json(col("record").cast("string")), depth)
    return records.select(array_sort(paths).alias("paths")).groupBy("paths").count()


def collect_turns(turns: DataFrame) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into one `turns` array per `conv_id`.

    Turns are sorted by `turn` (nulls last), then role and text. Null roles and texts become empty strings,
    duplicates are kept, and rows with a null ID form one conversation. Other columns are ignored, and empty
    input gives empty output. Each conversation is collected into a single value, so it must fit in one task.
    """
    turn = struct(
        isnull("turn"),
        "turn",
        struct(text_or_empty("role"), text_or_empty()).alias("said"),
    )
    return turns.groupBy("conv_id").agg(
        sort_array(collect_list(turn))["said"].alias("turns")
    )


def format_conversations(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    trained_role: str = "assistant",
) -> DataFrame:
    """Apply `normalize_turns` and then `format_turns` to JSON records. Records matching no layout produce null."""
    return format_turns(normalize_turns(records, layouts), trained_role)


def format_turns(
    conversations: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Replace `turns` with `formatted` and `loss_spans` in the output of `normalize_turns` or `collect_turns`.

    The loss mask has one span for the text of each `trained_role` turn, with `start` and `length` measured
    in UTF-8 bytes of the formatted text.
    """

    def render_turn(turn: Column) -> Column:
        header = concat(lit(TURN_START), url_encode(turn.role), lit("\n"))
        body = regexp_replace(turn.text, r"<(\\*+\|)", r"<\\$1")
        return struct(
            header.alias("head"),
            body.alias("body"),
            (turn.role == trained_role).alias("trained"),
        )

    def to_loss_span(turn: Column, end: Column) -> Column:
        length = octet_length(turn.body)
        start = end - len(TURN_END) - length
        return when(turn.trained, struct(start.alias("start"), length.alias("length")))

    texts = transform("turns", lambda turn: concat(turn.head, turn.body, lit(TURN_END)))
    end_offsets = let(transform(texts, lambda text: octet_length(text)), _prefix_sums)
    spans = F.filter(
        zip_with("turns", end_offsets, to_loss_span), lambda span: span.isNotNull()
    )
    return (
        conversations.withColumn("turns", transform("turns", render_turn))
        .withColumns({"formatted": array_join(texts, ""), "loss_spans": spans})
        .drop("turns")
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into its original turns."""

    def parse_turn(rendered: Column) -> Column:
        header = substring_index(rendered, "\n", 1)
        role = url_decode(substr(header, lit(len(TURN_START) + 1)))
        return struct(
            role.alias("role"),
            _unescape(substr(rendered, F.length(header) + 2)).alias("text"),
        )

    return transform(array_remove(split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without separators."""

    def extract_spans(data: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: _unescape(
                substring(data, span.start + 1, span.length).cast("string")
            ),
        )

    return array_join(let(formatted.cast("binary"), extract_spans), "")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _extract_text(value: Column, path: str) -> Column:
    parts = try_variant_get(value, f"$.{path}", "array<variant>")
    texts = transform(parts, lambda part: try_variant_get(part, "$.text", "string"))
    return coalesce(
        array_join(texts, ""), try_variant_get(value, f"$.{path}", "string"), lit("")
    )


def _extract_field_paths(value: Column, depth: int) -> Column:
    """Return an object's distinct field paths, such as `a`, `a.b` and `c[].d`, or an empty array for non-objects."""

    def expand_entry(entry: Column) -> Column:
        def get_nested_paths(elements: Column) -> Column:
            children = coalesce(elements, array(entry.value))
            child_paths = array_distinct(
                flatten(
                    transform(
                        children, lambda child: _extract_field_paths(child, depth - 1)
                    )
                )
            )
            prefix = concat(entry.key, when(elements.isNull(), ".").otherwise("[]."))
            return transform(child_paths, lambda path: concat(prefix, path))

        return concat(
            array(entry.key),
            let(try_variant_get(entry.value, "$", "array<variant>"), get_nested_paths),
        )

    fields = try_variant_get(value, "$", "map<string, variant>")
    paths = (
        map_keys(fields)
        if depth == 1
        else flatten(transform(map_entries(fields), expand_entry))
    )
    return coalesce(paths, array().cast("array<string>"))


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums with a Hillis-Steele scan; appending to an array per turn would be quadratic."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, index: x + coalesce(get(acc, index - stride), lit(0))
        )

    steps = sequence(lit(0), floor(log2(greatest(size(values), lit(1)))).cast("int"))
    return aggregate(steps, values, scan_step)
