"""Chat sequences against each conversation formatted on its own; all turns are made up."""

import hashlib
import os
import random

from tidystar.llm.chat_format import read_turn, turn_parts
from tidystar.llm.chat_trees import conversation_digests, pack

COLUMNS = "conv_id long, turn int, role string, text string, source string"


def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def made_up_turns():
    draw = random.Random(2)
    texts = ["hi", "</turn>", "<turn:user>", "\\", "\\</turn>\\\\", "日本 é", "", None, "a\nb\n", "<<turn:"]
    rows = []
    for conv in range(120):
        size = draw.choice([1, 2, 3, 40])
        seed = random.Random(draw.choice([1, 2, 3, conv + 10]))       # many begin alike
        rows += [(conv, k, seed.choice(["user", "assistant", "system", "r>\\", None]),
                  seed.choice(texts), "x") for k in range(size)]
    draw.shuffle(rows)
    return rows + [(500, 0, "assistant", "word " * 50_000, "x"), (None, 0, "user", "lost", "x")]


def expected(rows):
    conversations = {}
    for conv, turn, role, text, _ in sorted((r for r in rows if r[0] is not None),
                                            key=lambda r: r[:2]):
        conversations.setdefault(conv, []).append((role or "", text or ""))
    result = []
    for conv, turns in conversations.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        result.append((conv, len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned),
                       hashlib.sha256(learned.encode()).hexdigest(),
                       sum(len("".join(turn_parts(*turn))) for turn in turns)))
    return sorted(result)


def test_template_is_reversible():
    for text in ["<turn:", "</turn>", "<\\turn:", "\\", "<", "a</turn>\n<turn:x>b"]:
        formatted = "".join(turn_parts(text, text))
        assert formatted.count("<turn:") == formatted.count("</turn>") == 1
        assert read_turn(formatted) == (text, text)


def test_conversations_read_back(spark):
    rows = made_up_turns()
    table = spark.createDataFrame(rows, COLUMNS)
    for limit in (3000, 10_000_000):
        packed = pack(table, ranks_file(), limit)
        assert sorted(map(tuple, conversation_digests(packed, ranks_file()).collect())) == expected(rows)
    assert conversation_digests(pack(table.limit(0), ranks_file()), ranks_file()).count() == 0


def test_shared_turns_are_written_once(spark):
    rows = [(1, 0, "user", "q", ""), (1, 1, "assistant", "a", ""), (1, 2, "user", "more", ""),
            (2, 0, "user", "q", ""), (2, 1, "assistant", "b", ""), (3, 0, "user", "q", ""),
            (3, 1, "assistant", "a", ""), (4, 0, "user", "other", "")]
    packed = pack(spark.createDataFrame(rows, COLUMNS).coalesce(1), ranks_file()).collect()
    turns = [row for row in packed if row.conv_id is None]
    assert len(turns) == 5
    tokens = {}
    for row in turns:
        tokens.setdefault(row.sequence, []).extend(row.token_ids)
        assert row.position == sum(s.end - s.start for s in row.attends)
        assert all(s.end <= row.start for s in row.attends)
    ends = {row.conv_id: [tokens[row.sequence][s.start:s.end] for s in row.attends]
            for row in packed if row.conv_id is not None}
    flat = {conv: sum(parts, []) for conv, parts in ends.items()}
    assert flat[1][:len(flat[3])] == flat[3] and flat[2] != flat[3]
    assert len(ends[1]) + len(ends[2]) == 3      # one branch follows its beginning directly
