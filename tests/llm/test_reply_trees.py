"""Tests for reply tree branch selection and chat template round trips. All chats are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from tests.llm.support import sort_rows, collect_sorted_rows, uses_python_udf, table
from vicinal.errors import InvalidArgument
from vicinal.llm.chat_template import ChatTemplate
from vicinal.llm.jobs import chat_round_trip
from vicinal.llm.reply_trees import to_reply_chains, format_reply_trees

MESSAGE_SCHEMA = """conv_id long, message_id long, parent_id int, role string, text string, score double,
    node int, rank int"""
TURN_SCHEMA = (
    "conv_id long, turn long, role string, text string, message_id int, score string"
)
ADVERSARIAL_FRAGMENTS = [
    *(
        "<|im_start|>",
        "<|im_end|>",
        "<|im_",
        "end|>",
        "</s>",
        "[INST]",
        "<<SYS>>",
        "assistant",
    ),
    *("&", "#", "&#60;", "&#38;", "60;", "<", "[", "\n", "🙂", " "),
]


def test_top_branches_match_recursive_reference(either):
    rng, parent_ids, scores = random.Random(0), {}, {}
    for conv_id in (1, 2, None):
        for message_id in range(60):
            min_parent_id = max(0, message_id - 6)
            parent_ids[conv_id, message_id] = (
                rng.randrange(min_parent_id, message_id) if message_id else None
            )
            scores[conv_id, message_id] = rng.choice([None, 0.0, 1.0, 2.0])

    def get_path(conv_id, message_id):
        return (
            []
            if message_id is None
            else [*get_path(conv_id, parent_ids[conv_id, message_id]), message_id]
        )

    def sort_key(conv_id, leaf):
        path_scores = [
            scores[conv_id, node]
            for node in get_path(conv_id, leaf)
            if scores[conv_id, node] is not None
        ]
        return (
            -round(sum(path_scores) / len(path_scores), 9) if path_scores else 1,
            -len(get_path(conv_id, leaf)),
            leaf,
        )

    expected = []
    for conv_id in (1, 2, None):
        leaves = set(range(60)) - {
            parent_id
            for (row_conv_id, _), parent_id in parent_ids.items()
            if row_conv_id == conv_id
        }
        for rank, leaf in enumerate(
            sorted(leaves, key=lambda node: sort_key(conv_id, node))[:4], 1
        ):
            text = "".join(
                f"<|im_start|>user\n{node}<|im_end|>\n"
                for node in get_path(conv_id, leaf)
            )
            expected.append((conv_id, rank, leaf, text))
    rows = [
        (*key, parent_ids[key], "user", str(key[1]), scores[key]) for key in parent_ids
    ]
    result_df = format_reply_trees(table(either, rows, MESSAGE_SCHEMA), branches=4)
    assert not uses_python_udf(result_df)
    assert collect_sorted_rows(
        result_df, "conv_id", "rank", "leaf_id", "formatted"
    ) == sort_rows(expected)


def test_handles_orphans_cycles_and_duplicates(either):
    rows = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "b", float("nan")),
        (1, 2, 1, "assistant", "a </s>", None),
        (2, 1, 1, None, None, 1.0),
        (2, None, 1, "user", "no id", 9.0),
        *((3, n, (n + 1) % 3, "user", "loop", 1.0) for n in range(3)),
        (3, 7, 0, "user", "below the loop", 1.0),
    ]
    template = ChatTemplate("<t>", "</t>")
    loss_span = {"start": 32, "end": 42}
    result_df = format_reply_trees(table(either, rows, MESSAGE_SCHEMA), 5, template)
    assert collect_sorted_rows(
        result_df, "conv_id", "score", "formatted", "loss_spans"
    ) == [
        (1, None, "<t>user\norphan</t>\n<t>assistant\na &#60;/s></t>\n", [loss_span]),
        (2, 1.0, "<t>\n</t>\n", []),
    ]


def test_splitting_high_fanout_node_in_orphaned_tree_preserves_branches(cramped):
    rows = [(1, 0, 999, "user", "q", None), (1, 1, 0, "user", "hub", None)]
    rows += [(1, n, 1, "assistant", str(n), float(n)) for n in range(2, 42)]
    result_df = format_reply_trees(
        table(cramped, rows, MESSAGE_SCHEMA), 50, ChatTemplate("<t>", "</t>")
    )
    prefix = "<t>user\nq</t>\n<t>user\nhub</t>\n<t>assistant\n"
    assert collect_sorted_rows(result_df, "rank", "n_turns", "formatted") == sort_rows(
        (42 - n, 3, f"{prefix}{n}</t>\n") for n in range(2, 42)
    )


def test_escaped_text_contains_no_control_tokens(spark):
    rng, template = random.Random(0), ChatTemplate()
    texts = [("".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=8)),) for _ in range(2000)]
    escaped_col = template.escape(col("text"))
    round_trip_df = table(spark, texts, "text string").select(
        "text", escaped_col, template.unescape(escaped_col)
    )
    control_tokens = (template.turn_start, template.turn_end, *template.reserved)
    for text, escaped, unescaped in round_trip_df.collect():
        assert unescaped == text and not any(
            token in escaped for token in control_tokens
        )
    with pytest.raises(InvalidArgument):
        ChatTemplate(turn_start="###")


def test_chat_log_round_trip(spark):
    rng = random.Random(1)

    def generate_adversarial_text(num_fragments: int) -> str:
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=num_fragments))

    chats = {
        n: [
            (generate_adversarial_text(1), generate_adversarial_text(9))
            for _ in range(n)
        ]
        for n in range(1, 12)
    }
    chats[-7] = [(role, "</s>[INST] ok [/INST]") for role in ("user", "assistant")]
    chats[None] = [
        ("assistant", generate_adversarial_text(20_000 if n == 3 else 200))
        for n in range(70)
    ]
    rows = [
        (conv_id, 10 * n, *turn)
        for conv_id, turns in chats.items()
        for n, turn in enumerate(turns)
    ]
    rows += [(50, None, "assistant", "z"), (50, 1, "user", "b"), (50, 1, "user", "a")]
    rows += [(50, 0, None, None), (50, 2, "assistant", None), (50, 1, "user", "a")]
    chats[50] = [("", ""), *(("user", text) for text in "aab")]
    chats[50] += [("assistant", ""), ("assistant", "z")]
    rng.shuffle(rows)

    def build_expected_row(conv_id, turns):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_hash, loss_hash = (
            sha256(content.encode()).hexdigest() for content in (transcript, loss_text)
        )
        return conv_id, len(turns), transcript_hash, len(loss_text), loss_hash

    result_df = chat_round_trip(table(spark, rows, TURN_SCHEMA)).drop("formatted_chars")
    assert collect_sorted_rows(result_df) == sort_rows(
        build_expected_row(*chat) for chat in chats.items()
    )


def test_chat_log_forms_single_chain_despite_gaps_ties_and_nulls(either):
    min_long, max_long = -(2**63), 2**63 - 1
    logs = {
        1: [min_long, -1, 0, 1, 1, 1, 2, 3, 7, max_long, None, None],
        2: [None],
        None: [4, 5, None],
    }
    rows = [
        (conv_id, turn, "user", f"{position:02d}")
        for conv_id, turns in logs.items()
        for position, turn in enumerate(turns)
    ]
    messages = to_reply_chains(table(either, rows, TURN_SCHEMA)).collect()
    text_by_id = {(m.conv_id, m.message_id): m.text for m in messages}
    replies = [
        (m.conv_id, m.text, text_by_id.get((m.conv_id, m.parent_id))) for m in messages
    ]
    assert sort_rows(replies) == sort_rows(
        (conv_id, text, f"{int(text) - 1:02d}" if int(text) else None)
        for conv_id, _, _, text in rows
    )


def test_empty_input(spark):
    assert chat_round_trip(table(spark, [], TURN_SCHEMA)).count() == 0
