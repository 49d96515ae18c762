"""The search for benchmark passages against a full edit table, and on texts of few different characters."""

from __future__ import annotations

import random

from quoteyard.llm import decontaminate

WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll larch maple north ocean pearl quartz ridge".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def least_edits(passage: bytes, text: bytes) -> int:
    """Fewest edits between the passage and any part of the text, by the whole table."""
    row = [0] * (len(text) + 1)
    for i, byte in enumerate(passage, 1):
        last, row[0] = row[:], i
        for j, other in enumerate(text, 1):
            row[j] = min(last[j - 1] + (byte != other), last[j] + 1, row[j - 1] + 1)
    return min(row)


def with_edits(rng: random.Random, text: str, count: int) -> str:
    for _ in range(count):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "#", text[at] + "#"]) + text[at + 1 :]
    return text


def test_found_items_equal_a_full_edit_table():
    rng = random.Random(4)
    items = [prose(rng, n) for n in (6, 17, 24)] + ["=" * 40 + " end of the table"]
    index = decontaminate.index_passages(list(enumerate(items)))
    owners = index.edges.searchsorted(index.starts, "right") - 1
    texts = ["", None, "=" * 300, prose(rng, 40)]
    for item in items:
        texts += [f"{prose(rng, 5)} {with_edits(rng, item, edits)} {prose(rng, 5)}" for edits in (0, 2, 5, 9)]
    for text in texts:
        data = decontaminate.normalise(text or "")
        expected = set()
        for owner, start, stop, budget in zip(owners.tolist(), index.starts, index.stops, index.budgets):
            if owner not in expected and least_edits(index.data[start:stop], data) <= budget:
                expected.add(owner)
        assert {m["item_id"] for m in decontaminate.find_passages(index, text)} == expected


def test_long_runs_of_one_character_are_paired_in_blocks(monkeypatch):
    items = [(1, "-" * 400), (2, "| --- " * 60), (3, "x" * 50 + "-" * 60 + "y" * 50)]
    index = decontaminate.index_passages(items)
    assert {m["item_id"] for m in decontaminate.find_passages(index, "-" * (1 << 20))} == {1}
    text = "| --- " * 2000 + "-" * 500 + "x" * 50 + "-" * 60 + "y" * 50
    found = list(decontaminate.find_passages(index, text))
    assert {m["item_id"] for m in found} == {1, 2, 3}
    monkeypatch.setattr(decontaminate, "MOST_PAIRS", 1 << 12)
    assert list(decontaminate.find_passages(index, text)) == found


def test_passages_across_segments_are_found():
    rng = random.Random(8)
    item = prose(rng, 17)
    index = decontaminate.index_passages([(1, item)])
    for before in range(decontaminate.SEGMENT - len(item) - 20, decontaminate.SEGMENT + 20, 7):
        (match,) = decontaminate.find_passages(index, "z" * before + " " + item + " " + "z" * 5000)
        assert (match["matched_bytes"], match["edits"], match["start"]) == (len(item), 0, before + 1)
