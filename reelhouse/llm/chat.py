"""Build one training example per assistant reply, with all preceding turns as context.

The loss mask covers only the reply, so each reply is trained on exactly once, in its original
context. All logic uses native Spark expressions; no Python runs on executors.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.conversations import ASSISTANT, normalize_turns
from reelhouse.operators.parallelism import get_shuffle_partitions


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings that delimit the turns of a conversation.

    - `begin`: the prefix of every example.
    - `roles`: the opening and closing delimiters for `assistant` and any additional roles.
    - `other_role`: the delimiters for unlisted roles, placed before the role name, between the name
      and the text, and after the text.

    Control strings within a text are escaped with a backslash after their first character, and
    backslashes are doubled. This prevents turn injection and lets every text round-trip exactly.
    """

    begin: str
    roles: Mapping[str, tuple[str, str]]
    other_role: tuple[str, str, str]

    def __post_init__(self) -> None:
        openers = [self.other_role[0], *(opener for opener, _ in self.roles.values())]
        start_tokens = [self.begin, *openers, self.other_role[1]]
        if ASSISTANT not in self.roles or len({*start_tokens} - self._closers) < len(
            start_tokens
        ):
            raise ValueError(
                "A template needs an assistant, and only closers may be shared."
            )
        for token, other in product(self.control_strings, repeat=2):
            overlaps = any(
                other.startswith(token[offset:]) for offset in range(1, len(token))
            )
            if (
                len(token) < 2
                or "\\" in token
                or overlaps
                or (token != other and token in other)
            ):
                raise ValueError(
                    f"{token!r} could not be told from text or from {other!r}."
                )

    @property
    def control_strings(self) -> list[str]:
        role_delimiters = (token for pair in self.roles.values() for token in pair)
        return sorted({self.begin, *role_delimiters, *self.other_role})

    def escape(self, text: Column) -> Column:
        patterns = (
            rf"\Q{token[0]}\E(?=\Q{token[1:]}\E)" for token in self.control_strings
        )
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, role: Column, text: Column) -> Column:
        """Escape a turn's text and wrap it in the delimiters for its role."""
        prefix, separator, suffix = map(F.lit, self.other_role)
        opener = F.concat(prefix, self.escape(role), separator)
        closer = suffix
        for name, delimiters in self.roles.items():
            opener = F.when(role == name, delimiters[0]).otherwise(opener)
            closer = F.when(role == name, delimiters[1]).otherwise(closer)
        return F.concat(opener, self.escape(text), closer)

    def read_turns(self, example: Column) -> Column:
        """Parse a formatted example back into its original (role, text) turns."""
        prefix, separator, _ = self.other_role

        def parse_turn(rendered: Column) -> Column:
            name, text = (
                F.split_part(rendered, F.lit(separator), F.lit(part)) for part in (1, 2)
            )
            role = self.unescape(_strip_prefix(name, prefix))
            for known_role, (opener, _) in self.roles.items():
                role = F.when(rendered.startswith(opener), known_role).otherwise(role)
                text = F.when(
                    rendered.startswith(opener), _strip_prefix(rendered, opener)
                ).otherwise(text)
            return F.struct(role.alias("role"), self.unescape(text).alias("text"))

        segments = F.split(
            _strip_prefix(example, self.begin), _literal_alternation(self._closers)
        )
        return F.transform(F.array_remove(segments, ""), parse_turn)

    @property
    def _closers(self) -> set[str]:
        return {self.other_role[2], *(closer for _, closer in self.roles.values())}


INSTRUCT_TEMPLATE = ChatTemplate(
    begin="<s>",
    roles={
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        ASSISTANT: ("[REPLY]", "</s>"),
    },
    other_role=("[ROLE]", "[/ROLE]", "[/TURN]"),
)


def expand_targets(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    *,
    keep_unanswered: bool = False,
    train_on_closer: bool = False,
    examples_per_task: int = 64,
    per_conversation: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one example (conv_id, n_turns, text, loss_start, loss_end) per assistant turn.

    `text` contains the first `n_turns` turns. The loss mask spans the last turn's escaped text, as
    0-based, end-exclusive code point offsets. `train_on_closer` extends it to include the reply's
    closing delimiter. `is_last` flags a conversation's longest example. With `keep_unanswered`, a
    conversation that does not end in a reply gets an extra example with all its turns and an empty
    mask.

    Turns are sorted by `turn`, nulls first, with ties broken by role and then text. Null roles and
    texts become empty strings, duplicate rows count as separate turns, and rows with a null id form
    one conversation. Texts are never truncated, other columns are ignored, and empty input produces
    no examples.

    Each conversation is aggregated into one row, since its last example must contain it anyway.
    Output size is quadratic in conversation length, so long conversations are repartitioned in
    batches of `examples_per_task` examples to limit skew.

    `per_conversation` is an optional transform that processes each conversation's examples
    independently, such as `audit_examples`. It is equivalent to transforming the result, but can
    group by `conv_id` without a shuffle, except for the repartitioned conversations.
    """
    conversations = _format_conversations(turns, template, keep_unanswered)
    is_long = F.size("targets") > examples_per_task
    short_df = conversations.filter(~is_long)
    long_df = conversations.filter(is_long)
    batch_dfs = short_df, _distribute_targets(long_df, examples_per_task)
    examples = (
        _build_examples(batches, template, train_on_closer) for batches in batch_dfs
    )
    short_result, long_result = (
        map(per_conversation, examples) if per_conversation else examples
    )
    return short_result.unionByName(long_result)


def extract_target_text(template: ChatTemplate = INSTRUCT_TEMPLATE) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    start = F.col("loss_start")
    end = F.col("loss_end")
    return template.unescape(F.substring("text", start + 1, end - start))


def audit_examples(
    examples: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Compute counts and checksums to reconcile examples with their source without a text diff.

    Returns one row per `conv_id` with `n_turns` and `turns_sha256` for the turns parsed from its
    last example (hashing each role and text followed by a line feed); `loss_chars` and
    `loss_sha256` for all target text in order; and `formatted_chars` and `n_examples` as totals.
    """
    parsed = examples.select(
        "conv_id",
        F.struct("n_turns", extract_target_text(template).alias("text")).alias("reply"),
        F.when(F.col("is_last"), template.read_turns(F.col("text"))).alias("turns"),
        F.length("text").alias("chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias(
            "trained"
        ),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def _format_conversations(
    turns: DataFrame, template: ChatTemplate, keep_unanswered: bool
) -> DataFrame:
    """Return rendered turns (`marked`) and `targets` (n_turns, is_reply, is_last) per `conv_id`."""
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    conversations = (
        normalize_turns(turns).groupBy("conv_id").agg(sorted_turns.alias("turns"))
    )

    def is_reply(turn_num: Column) -> Column:
        return F.element_at("turns", turn_num)["role"] == ASSISTANT

    def is_example_end(turn_num: Column) -> Column:
        return is_reply(turn_num) | (
            F.lit(keep_unanswered) & (turn_num == F.size("turns"))
        )

    def build_target(turn_num: Column, index: Column) -> Column:
        is_last = index == F.size("ends") - 1
        return F.struct(
            turn_num.alias("n_turns"),
            is_reply(turn_num).alias("is_reply"),
            is_last.alias("is_last"),
        )

    example_ends = F.filter(F.sequence(F.lit(1), F.size("turns")), is_example_end)
    rendered = F.transform(
        "turns", lambda turn: template.render(turn["role"], turn["text"])
    )
    return conversations.withColumn("ends", example_ends).select(
        "conv_id",
        rendered.alias("marked"),
        F.transform("ends", build_target).alias("targets"),
    )


def _distribute_targets(conversations: DataFrame, batch_size: int) -> DataFrame:
    """Split targets into rows of up to `batch_size`, drop unneeded turns, and repartition."""
    batch_starts = F.sequence(F.lit(1), F.size("targets"), F.lit(batch_size))
    return (
        conversations.withColumn("first", F.explode(batch_starts))
        .withColumn("targets", F.slice("targets", "first", batch_size))
        .withColumn(
            "marked", F.slice("marked", 1, F.element_at("targets", -1)["n_turns"])
        )
        .repartition(get_shuffle_partitions(conversations), "conv_id", "first")
        .drop("first")
    )


def _build_examples(
    batches: DataFrame, template: ChatTemplate, train_on_closer: bool
) -> DataFrame:
    """Explode `targets` and build one example per target from the rendered turns in `marked`."""
    examples = batches.select("conv_id", "marked", F.inline("targets")).select(
        "conv_id",
        "n_turns",
        "is_reply",
        "is_last",
        F.concat_ws("", F.lit(template.begin), F.slice("marked", 1, "n_turns")).alias(
            "text"
        ),
        F.length(F.get("marked", F.col("n_turns") - 1)).alias("turn_chars"),
    )
    opener_len, closer_len = map(len, template.roles[ASSISTANT])
    end = F.length("text").cast("long")
    is_reply = F.col("is_reply")
    mask = {
        "loss_start": end - F.col("turn_chars") + opener_len,
        "loss_end": end if train_on_closer else end - closer_len,
    }
    return examples.select(
        "conv_id",
        "n_turns",
        "text",
        *(
            F.when(is_reply, offset).otherwise(end).alias(name)
            for name, offset in mask.items()
        ),
        "is_last",
    )


def _strip_prefix(text: Column, prefix: str) -> Column:
    return F.substr(text, F.lit(len(prefix) + 1))


def _literal_alternation(literals: Iterable[str]) -> str:
    return "|".join(rf"\Q{literal}\E" for literal in sorted(literals))
