"""Windows of made-up conversations; made-up benchmark questions with other values."""

import hashlib
import random

from loomledger.llm import benchmark_leaks, chat
from loomledger.llm.tokens import encoder, tokenizer_path

#: Made up for the test: texts that look like marks.
ODD = [r"\### Assistant: </turn> ok", "<turn:user>", "\\", "", None, "a > b\n\n< c", "é\U0001f600"]


def test_windows_hold_every_turn_once(spark):
    rng, rows = random.Random(5), []
    for conv in [None, 1, 2, 3, 4]:
        n = {4: 300, 3: 1}.get(conv, 12)
        for turn in range(n):
            role = "system" if turn == 0 and conv in (1, 3, 4) else ("user", "assistant", None)[rng.choice([0, 1, 0, 1, 2])]
            text = rng.choice(ODD) if rng.random() < 0.4 else "word " * rng.choice([3, 20, 60, 200])
            rows.append((conv, turn, role, text))
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    windows = chat.training_windows(frame, 128, 32).cache()
    found = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    for conv in found:
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        learned = "".join(t for r, t in own if r == "assistant")
        r = found[conv]
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert len(found) == 5
    long = sorted((r for r in windows.collect() if r.conv_id == 4), key=lambda r: r.window)
    assert len(long) > 20 and all(chat.read_turns(r.text)[0][0] == "system" for r in long)
    assert chat.training_windows(frame.limit(0)).count() == 0


def test_windows_keep_their_budget(spark):
    count = lambda role, text: encoder(tokenizer_path()).count(text) + chat.MARK_TOKENS
    for system in (0, 40, 150, 230):
        rows = [(1, 0, "system", "rule " * system)] + [(1, i, "user", "word " * (1 + i * 7 % 12)) for i in range(1, 120)]
        frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
        for r in chat.training_windows(frame, 256, 64).collect():
            turns = chat.read_turns(r.text)
            assert sum(count(*t) for t in turns) <= 256 or len(turns) == 2


ITEM = ("Tom has 12 red apples and gives 5 of them to Anna before he walks 3 km to the market. "
        "How many apples does Tom have after he comes back from the market?")
OTHER = ITEM.replace("Tom", "Lucy").replace("12", "1,250").replace("5 ", "17 ").replace("Anna", "Mary Ann")


def test_leaks_with_other_values(spark):
    mixed = OTHER.replace("does Lucy", "does Peter")
    docs = [(1, f"Some text before. {ITEM} And after."), (2, f"so it goes: {OTHER} and on"), (3, mixed), (4, None), (5, ""),
            (6, "The market is closed today and nobody gives apples to anyone before the evening comes around again."),
            (1, f"Some text before. {ITEM} And after."), (7, " ".join(str(i) for i in range(500)))]
    items = [(10, ITEM), (11, "too short"), (12, None), (13, " ".join(str(i) for i in range(50)))]
    found = {(r.doc_id, r.item_id): r for r in benchmark_leaks.find_leaks(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, item_id string"),
        spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    assert set(found) == {(1, 10), (2, 10)}
    assert found[1, 10].changed_slots == 0 and found[1, 10].share == 1
    assert found[2, 10].changed_slots >= 4


def leaks(spark, docs, items):
    found = benchmark_leaks.find_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string"),
                                       spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string"))
    return {(r.doc_id, r.item_id): r for r in found.collect()}


def test_leaks_with_one_edited_occurrence(spark):
    # Made up for the test: repeated names, numbers and first words, of which one is edited.
    short = "The farmer sells 4 eggs and 4 pears at noon. The buyer pays with old silver coins."
    docs = [short.replace("The buyer", "This buyer"), short.replace("The farmer", "A farmer").replace("The buyer", "This buyer"),
            short.replace("4 eggs", "6 eggs").replace("4 pears", "9 pears"), ITEM.replace("does Tom", "does Peter")]
    assert set(leaks(spark, docs, [short, ITEM])) == {(0, 0), (1, 0), (2, 0), (3, 1)}


def test_leaks_in_other_case(spark):
    docs = [f"Before it. {ITEM.lower()} and after", f"BEFORE. {ITEM.upper()} AND AFTER", ITEM.title(), ITEM.lower().replace("12", "40")]
    found = leaks(spark, docs, [ITEM])
    assert set(found) == {(i, 0) for i in range(4)}
    assert [found[i, 0].changed_slots for i in range(4)] == [0, 0, 0, 1]


def test_short_items_are_found_as_exact_copies(spark):
    # Made up for the test: questions without a window of ordinary words.
    items = ["What is the capital of France?", "What is 12 + 7 * 31 - 4 + 18 - 9 + 55?", "法国的首都是哪里？", "法国的首都是哪一座城市，它有多少人口？"]
    docs = [f"so they asked: {i} and left" for i in items[:2]] + [f"他问我{i}我不知道" for i in items[2:]]
    docs += ["What is the capital of Spain? In France.", "What is 12 + 7 * 31 - 4 + 18 - 9 + 56?", "法国的城市"]
    assert set(leaks(spark, docs, items)) == {(i, i) for i in range(4)}


def test_leaks_find_every_embedded_item(spark, sf001):
    from loomledger.tables import read_table
    docs = read_table(spark, sf001, "documents").select("doc_id", "text").collect()
    items = read_table(spark, sf001, "benchmark").collect()
    planted = {d.doc_id for d in docs for i in items if i.text in d.text}
    assert {r.doc_id for r in benchmark_leaks.benchmark_leaks(spark, sf001).collect()} == planted
