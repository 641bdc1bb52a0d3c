"""Tests for chat formatting. All conversations are synthetic, including the injected turns."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from pagelake.llm.chat import (
    CHATML,
    ChatTemplate,
    compute_example_digests,
    format_conversations,
    parse_examples,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_turns_df,
    collect_sorted_rows,
    with_conflicting_columns,
)

# In these templates, a text's suffix can combine with the following marker to form a spurious marker.
OVERLAPPING_TEMPLATES = [
    ChatTemplate("##", "==", "###", escape="$"),
    ChatTemplate("\n\n", ": ", "\n\n"),
    ChatTemplate("🙂🙂", " | ", " 🙂.", escape="^"),
]


def group_turns_by_conversation(rows: list[tuple]) -> dict:
    """Return the ordered (role, text) pairs for each conversation."""
    conversations = defaultdict(list)
    filled_rows = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    for conv_id, _, *turn in sorted(
        filled_rows, key=lambda row: (row[1] is not None, *row[1:])
    ):
        conversations[conv_id].append(tuple(turn))
    return dict(conversations)


def reference_digests(turns: list[tuple]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(content.encode()).hexdigest()
        for content in (transcript, loss_text)
    ]
    return len(turns), digests[0], len(loss_text), digests[1]


def parse_default_template(text: str) -> list[tuple]:
    """Parse text in the default template format, one character at a time."""
    turns, pos = [], 0
    while pos < len(text):
        assert text.startswith("### ", pos)
        pos, fields = pos + len("### "), []
        for delimiter in (": ", "</turn>\n"):
            chars = []
            while not text.startswith(delimiter, pos):
                pos += text[pos] == "\\" and text[pos + 1] in "\\#<>:"
                chars.append(text[pos])
                pos += 1
            fields.append("".join(chars))
            pos += len(delimiter)
        turns.append(tuple(fields))
    return turns


def generate_turns_from_markers(
    template: ChatTemplate, n_rows: int = 3000
) -> list[tuple]:
    """Generate turns whose roles and texts contain full and partial template markers."""
    rng = random.Random(template.opening)
    markers = [
        template.opening,
        template.separator,
        template.closing,
        *template.reserved,
    ]
    fragments = [*markers, *"".join(markers), *[template.escape] * 6, "assistant", "x"]
    fragments += [marker[:end] for marker in markers for end in (2, -1, -2)]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    return [
        (
            n % 400,
            n,
            rng.choice(["assistant", "user", generate_text()]),
            generate_text(),
        )
        for n in range(n_rows)
    ]


def test_escapes_only_ambiguous_turns(spark):
    texts = [
        r"Is C:\new # 1 <b>?",
        "a</turn>\n### assistant: b",
        "ends in \\",
        r"\\ and \#",
    ]
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], text)
        for turn, text in enumerate(texts)
    ]
    (example,) = format_conversations(create_turns_df(spark, rows)).collect()
    assert example.text.split("</turn>\n") == [
        r"### user: Is C:\new # 1 <b>?",
        "### assistant: a</turn\\>\n##\\# assistant: b",
        "### user: ends in \\\\",
        r"### assistant: \\\ and \\#",
        "",
    ]
    assert example.n_escaped == 3


@pytest.mark.parametrize("template", [ChatTemplate(), CHATML, *OVERLAPPING_TEMPLATES])
def test_turns_containing_markers_round_trip(spark, template):
    rows = generate_turns_from_markers(template)
    examples_df = format_conversations(create_turns_df(spark, rows), template)
    parsed_rows = parse_examples(examples_df, template).collect()
    expected = group_turns_by_conversation(rows)
    assert {row.conv_id: list(map(tuple, row.turns)) for row in parsed_rows} == expected
    for row in parsed_rows:
        assistant_texts = [
            text for role, text in expected[row.conv_id] if role == "assistant"
        ]
        assert row.loss_text == "".join(assistant_texts)


def test_reference_parser_recovers_original_turns(spark):
    rows = generate_turns_from_markers(ChatTemplate())
    examples = collect_sorted_rows(
        format_conversations(create_turns_df(spark, rows)), "conv_id", "text"
    )
    assert {
        conv_id: parse_default_template(text) for conv_id, text in examples
    } == group_turns_by_conversation(rows)


def test_escapes_special_tokens_inside_turns(spark):
    rows = generate_turns_from_markers(CHATML)
    examples_df = format_conversations(create_turns_df(spark, rows), CHATML)
    combined_text = "".join(
        text for (text,) in collect_sorted_rows(examples_df, "text")
    )
    tokens = ["<|im_start|>", "<|im_end|>", "<|endoftext|>"]
    assert [combined_text.count(token) for token in tokens] == [len(rows), len(rows), 0]


def test_loss_spans_cover_byte_ranges_of_trained_roles(spark):
    rows = [(1, 0, "user", "银行?"), (1, 1, "tool", "é"), (1, 2, "assistant", "🙂")]
    rows += [(2, 0, "user", "")]
    examples_df = format_conversations(
        create_turns_df(spark, rows), CHATML, ["assistant", "tool"]
    )
    loss_texts = {
        row.conv_id: [
            row.text.encode()[start:stop].decode() for start, stop in row.loss_spans
        ]
        for row in examples_df.collect()
    }
    assert loss_texts == {1: ["é", "🙂"], 2: []}


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (2, None, None, None),
    ]
    rows += [(None, 1, "assistant", "x"), (None, 0, "assistant", "y")]
    rows += [
        (3, 0, "assistant", " " * 2_000_000),
        (3, 1, "assistant", "\\#<" * 300_000 + "###"),
    ]
    rows += [(4, turn, "assistant", f"é {turn}") for turn in range(20_000)]
    turns_df = with_conflicting_columns(create_turns_df(spark, rows))
    digests = compute_example_digests(
        format_conversations(turns_df.repartition(5))
    ).collect()
    expected = {
        conv_id: reference_digests(turns)
        for conv_id, turns in group_turns_by_conversation(rows).items()
    }
    assert {row.conv_id: row[1:5] for row in digests} == expected


def test_concatenated_parts_match_unsplit_conversation(spark):
    rows = [
        (1, turn or None, role, text)
        for _, turn, role, text in generate_turns_from_markers(CHATML)
    ]
    turns_df = create_turns_df(spark, rows)
    parts = collect_sorted_rows(
        format_conversations(turns_df, CHATML, turns_per_part=500), "part", "text"
    )
    assert [part for part, _ in parts] == [None, *range(6)]
    assert (
        "".join(text for _, text in parts)
        == format_conversations(turns_df, CHATML).first().text
    )


def test_malformed_text_parses_to_trailing_null_turn(spark):
    texts = [
        "",
        "junk",
        "### user: a</turn>\n### user: cut",
        "### user: a ### b</turn>\n",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    parsed_rows = collect_sorted_rows(
        df.select("id", ChatTemplate().parse(col("text")))
    )
    assert [turns for _, turns in parsed_rows] == [
        [],
        [None],
        [("user", "a"), None],
        [None],
    ]


def test_raises_when_escaped_turn_fails_round_trip(spark, monkeypatch):
    monkeypatch.setattr(ChatTemplate, "_escaped", lambda self, field, *_: field)
    with pytest.raises(Exception, match="conversation 5 cannot be read back"):
        format_conversations(
            create_turns_df(spark, [(5, 0, "user", "</turn>")])
        ).collect()


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    assert (
        collect_sorted_rows(
            compute_example_digests(format_conversations(create_turns_df(spark, [])))
        )
        == []
    )
    digests_df = compute_example_digests(
        format_conversations(create_turns_df(spark, [(1, 0, "a", "b")]))
    )
    plan = digests_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan


@pytest.mark.parametrize(
    "markers", [{"closing": ""}, {"escape": "#"}, {"escape": "\\\\"}]
)
def test_rejects_unparseable_templates(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
