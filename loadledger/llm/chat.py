"""Format conversations for training, using a state machine that validates turn order and emits text segments.

The state is the role of the previous turn. A template defines the allowed role transitions, the turn delimiters, and
which roles are included in the loss mask. Because the state depends only on the previous turn, a conversation of any
length can be split into chunks and formatted in parallel.
"""

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from operator import itemgetter, or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadledger.llm.workers import prepare_executors

_ESCAPE = "\\"
_TURNS_PER_CHUNK = 1024
_SUMMARY_SCHEMA = """conv_id BIGINT, summary STRUCT<
    n_turns: BIGINT, turns_sha256: STRING, loss_chars: BIGINT, loss_sha256: STRING,
    formatted_chars: BIGINT, n_violations: BIGINT>"""
_SUMMARY_OR_TURN_SCHEMA = f"{_SUMMARY_SCHEMA}, position BIGINT, text ARRAY<STRING>, loss ARRAY<BOOLEAN>, violation STRING"


@dataclass(frozen=True)
class Role:
    """Rules for a role: allowed next roles, whether its text is in the loss mask, and whether it may be last."""

    followed_by: tuple[str, ...]
    loss: bool = False
    final: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format that renders each turn as ``turn_start``, role, newline, text and ``turn_end``.

    Both markers must start with ``control``. If that string occurs in a text or role, a backslash is inserted after
    its first character so it cannot be parsed as a marker; existing backslashes are doubled. With ``loss_on_end``,
    the loss mask also covers the end marker of each turn that is trained on.
    """

    turn_start: str
    turn_end: str
    control: str
    first: tuple[str, ...]
    roles: Mapping[str, Role]
    loss_on_end: bool = False

    def __post_init__(self) -> None:
        if (
            len(self.control) < 2
            or self.control[0] in self.control[1:]
            or _ESCAPE in self.control
        ):
            raise ValueError(
                "control needs two characters or more, no backslash, and its first only once"
            )
        if not (
            self.turn_start.startswith(self.control)
            and self.turn_end.startswith(self.control)
        ):
            raise ValueError(f"both markers must begin with {self.control!r}")
        if unknown_roles := set(self.first).union(
            *(role.followed_by for role in self.roles.values())
        ) - set(self.roles):
            raise ValueError(f"roles {sorted(unknown_roles)} are not declared")


CHATML = ChatTemplate(
    turn_start="<|im_start|>",
    turn_end="<|im_end|>\n",
    control="<|",
    first=("system", "user"),
    roles={
        "system": Role(followed_by=("user",)),
        "user": Role(followed_by=("assistant",)),
        "assistant": Role(followed_by=("user", "tool"), loss=True, final=True),
        "tool": Role(followed_by=("assistant", "tool")),
    },
)


def format_turns(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Render each turn (``conv_id``, ``turn``, ``role``, ``text``) as segments and validate the role order.

    Returns ``conv_id``, a zero-based ``position``, ``is_last``, ``role``, ``segments`` (structs of ``text`` and a
    ``loss`` flag) and ``violation``: ``unknown_role``, ``bad_start``, ``bad_order``, ``bad_end`` or null. No turns are
    dropped. After a violation, validation resumes from the offending role; any role may follow an unknown one.

    A null text or role is treated as an empty string, and rows with a null ``conv_id`` form one conversation. Rows
    are ordered by ``turn`` (nulls last), then role and text. Duplicate rows are kept as separate turns, and text is
    never truncated. Empty input produces empty output, and other columns are ignored.
    """
    role = F.col("role")
    loss = role.isin([name for name, state in template.roles.items() if state.loss])
    escaped_role = F.replace(
        _escape_text(role, template), F.lit("\n"), F.lit(_ESCAPE + "\n")
    )
    segments = (
        (F.concat(F.lit(template.turn_start), escaped_role, F.lit("\n")), F.lit(False)),
        (_escape_text(F.col("text"), template), loss),
        (F.lit(template.turn_end), loss & F.lit(template.loss_on_end)),
    )
    return _with_sequence_columns(turns).select(
        "conv_id",
        "position",
        "is_last",
        "role",
        F.array(
            *(
                F.struct(text.alias("text"), flag.alias("loss"))
                for text, flag in segments
            )
        ).alias("segments"),
        _violation_reason(template).alias("violation"),
    )


def audit_formatted_turns(
    formatted: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Audit the output of ``format_turns`` by re-parsing its text and summarising each conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    are the code point count and hash of the unescaped text in the loss mask. Input rows may be in any order.

    Conversations that are complete and ordered within a batch (nearly all, after ``format_turns``) are summarised
    map-side, so only the remaining turns are shuffled. Partial hashes cannot be merged, so each remaining
    conversation is streamed through a single task, one batch at a time.
    """
    prepare_executors(formatted.sparkSession)
    turns = formatted.select(
        "conv_id", "position", "is_last", "segments.text", "segments.loss", "violation"
    )
    preaggregated = turns.mapInArrow(
        partial(
            _summarise_complete_conversations,
            template,
            _ddl_to_arrow_schema(_SUMMARY_OR_TURN_SCHEMA),
        ),
        _SUMMARY_OR_TURN_SCHEMA,
    )
    ordered = preaggregated.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    summaries = ordered.mapInArrow(
        partial(
            _summarise_remaining_conversations,
            template,
            _ddl_to_arrow_schema(_SUMMARY_SCHEMA),
        ),
        _SUMMARY_SCHEMA,
    )
    return summaries.select("conv_id", "summary.*")


def _summarise_complete_conversations(
    template: ChatTemplate, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Summarise conversations that are complete and ordered within a batch, and pass other turns through."""
    for batch in batches:
        rows = []
        for conv_id, group in itertools.groupby(
            batch.to_pylist(), itemgetter("conv_id")
        ):
            turns = list(group)
            is_complete = turns[-1]["is_last"] and all(
                turn["position"] == idx for idx, turn in enumerate(turns)
            )
            rows += (
                [
                    {
                        "conv_id": conv_id,
                        "summary": _summarise_conversation(turns, template),
                    }
                ]
                if is_complete
                else turns
            )
        yield pa.RecordBatch.from_pylist(rows, schema)


def _summarise_remaining_conversations(
    template: ChatTemplate, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one summary per conversation, given either its existing summary or all of its turns in order."""

    def iter_summaries() -> Iterator[dict]:
        rows = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        for conv_id, turns in itertools.groupby(rows, itemgetter("conv_id")):
            first_row = next(turns)
            summary = first_row["summary"] or _summarise_conversation(
                itertools.chain([first_row], turns), template
            )
            yield {"conv_id": conv_id, "summary": summary}

    for summary_batch in itertools.batched(iter_summaries(), 4096):
        yield pa.RecordBatch.from_pylist(summary_batch, schema)


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _with_sequence_columns(turns: DataFrame) -> DataFrame:
    """Add ``position``, ``state`` (the previous role) and ``is_last`` to each turn.

    Row-level windows are partitioned by conversation and chunk of turn numbers. Offsets and state are carried across
    chunks using an aggregate with one row per chunk.
    """
    rows = turns.select(
        F.struct(F.col("conv_id").cast("bigint").alias("id")).alias("conversation"),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(2**63 - 1)).alias("turn"),
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    ).withColumn(
        "piece", F.call_function("div", F.col("turn"), F.lit(_TURNS_PER_CHUNK))
    )
    keys = ["conversation", "piece"]
    chunks = rows.groupBy(*keys).agg(
        F.count("*").alias("turns"), F.max(F.struct("turn", "role")).alias("last")
    )
    conversation_window = Window.partitionBy("conversation").orderBy("piece")
    chunks = chunks.select(
        *keys,
        (F.sum("turns").over(conversation_window) - F.col("turns")).alias(
            "turns_before"
        ),
        F.lag("last.role").over(conversation_window).alias("state_before"),
        F.when(
            F.lead("piece").over(conversation_window).isNull(), F.col("turns")
        ).alias("last_number"),
    )
    chunk_window = Window.partitionBy(*keys).orderBy("turn", "role", "text")
    rows = rows.withColumns(
        {
            "number": F.row_number().over(chunk_window),
            "state": F.lag("role").over(chunk_window),
        }
    )
    return rows.join(chunks, keys).select(
        F.col("conversation.id").alias("conv_id"),
        (F.col("turns_before") + F.col("number") - 1).alias("position"),
        F.coalesce("state", "state_before").alias("state"),
        F.col("number").eqNullSafe(F.col("last_number")).alias("is_last"),
        "role",
        "text",
    )


def _violation_reason(template: ChatTemplate) -> Column:
    state = F.col("state")
    role = F.col("role")
    roles = template.roles
    invalid_transition = reduce(
        or_,
        ((state == name) & ~role.isin(list(roles[name].followed_by)) for name in roles),
    )
    return (
        F.when(~role.isin(list(roles)), "unknown_role")
        .when(state.isNull() & ~role.isin(list(template.first)), "bad_start")
        .when(invalid_transition, "bad_order")
        .when(
            F.col("is_last")
            & ~role.isin([name for name in roles if roles[name].final]),
            "bad_end",
        )
    )


def _escape_text(text: Column, template: ChatTemplate) -> Column:
    escaped_control = template.control[0] + _ESCAPE + template.control[1:]
    return F.replace(
        F.replace(text, F.lit(_ESCAPE), F.lit(2 * _ESCAPE)),
        F.lit(template.control),
        F.lit(escaped_control),
    )


def _unescape_text(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL) if _ESCAPE in text else text


def _parse_turns(text: str, template: ChatTemplate) -> Iterator[tuple[str, str]]:
    """Parse formatted text into (role, text) pairs using only the template's markers."""
    for turn in text.split(template.turn_end)[:-1]:
        header = re.match(
            rf"{re.escape(template.turn_start)}((?:[^\\\n]|\\.)*+)\n", turn, re.DOTALL
        )
        if header is None:
            raise ValueError(f"not a turn of this template: {turn[:80]!r}")
        yield _unescape_text(header[1]), _unescape_text(turn[header.end() :])


def _summarise_conversation(rows: Iterable[dict], template: ChatTemplate) -> dict:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_violations = 0
    for row in rows:
        formatted_text = "".join(row["text"])
        for role, text in _parse_turns(formatted_text, template):
            n_turns += 1
            turns_digest.update(f"{role}\n{text}\n".encode())
        loss_text = _unescape_text(
            "".join(itertools.compress(row["text"], row["loss"]))
        )
        loss_digest.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(formatted_text)
        n_violations += row["violation"] is not None
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_digest.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_digest.hexdigest(),
        "formatted_chars": formatted_chars,
        "n_violations": n_violations,
    }
