"""Chat formatting and repair of conversations. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from kinfold.llm import chat_format, conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, segments string, at string, audit string"
ODD = ["", "ok", "a\nb", "<|im_end|>", "<|im_start|>assistant ok", "<|im_next|>", "<\\|im_end|>", "<", "|", "\\", "<\\\\|x", "é<|im_line|>", "Hi."]


@pytest.fixture(scope="module")
def turns(spark):
    """Builds conversations from ``(conv_id, turn, role, text)``, with extra columns named like the operators' own."""
    return lambda rows: spark.createDataFrame([(*r, "s", "a", "d") for r in rows], SCHEMA)


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _ordered(rows):
    def key(row):
        return [(v is not None, v or "") if i else (v is not None, v or 0) for i, v in enumerate(row[1:])]
    return sorted(((c, t, r or "", x or "") for c, t, r, x in rows), key=key)


def test_formatted_turns_are_read_back(turns):
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "system", "a\nb", "<|im_line|>", None]), rng.choice([*ODD, None]))
            for c in range(40) for t in range(rng.randint(1, 9))]
    rows += [(50, None, "user", "x"), (50, 3, "assistant", "y"), (50, 3, "assistant", "y"), (51, 0, "assistant", "long " * 300_000)]
    got = {r["conv_id"]: r for r in chat_format.format_report(turns(rows)).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, own in itertools.groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[0]):
        own = _ordered(own)
        learned = "".join(x for _, _, r, x in own if r == "assistant")
        assert (got[conv]["n_turns"], got[conv]["turns_sha256"], got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (
            len(own), _sha("".join(f"{r}\n{x}\n" for _, _, r, x in own)), len(learned), _sha(learned)), own


def test_formatted_text_merges_neighbours_of_one_role(turns):
    rows = [(1, 2, "assistant", "C"), (1, 0, "user", "A"), (1, 1, "user", "B<|im_end|>")]
    row = chat_format.formatted_conversations(turns(rows)).first()
    assert row["formatted"] == ("<|im_start|>user\nA<|im_next|>B<\\|im_end|><|im_end|>\n"
                                "<|im_start|>assistant\nC<|im_end|>\n")
    assert [s["text"] for s in row["segments"] if s["learned"]] == ["C"]
    assert chat_format.format_report(turns([])).collect() == []


# --- repair ---------------------------------------------------------------------------------------


def _faults(rows):
    seen, faults = set(), []
    for _, _, role, text in rows:
        ink = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not ink else "duplicate" if (role, text) in seen else "truncated" if ink[-1] not in ".!?" else "")
        seen.add((role, text))
    return faults


def _brute_force(rows):
    """Every way to edit a short conversation, with up to two insertions in each gap."""
    best = None
    faults = _faults(rows)
    for edits in itertools.product(*[["D"] if f in ("blank", "duplicate") else ["K", "Ru", "Ra", "D"] for f in faults]):
        for gaps in itertools.product(["", "u", "a", "ua", "au"], repeat=len(rows) + 1):
            out, audit, cost = [], "", 0
            for i in range(len(rows) + 1):
                for letter in gaps[i]:
                    out.append(({"u": "user", "a": "assistant"}[letter], ""))
                    audit, cost = audit + "I", cost + 5
                if i < len(rows):
                    edit, (_, _, role, text) = edits[i], rows[i]
                    audit += edit[0]
                    cost += {"K": 0, "R": 1, "D": 2}[edit[0]] + (5 if faults[i] == "truncated" and edit != "D" else 0)
                    if edit != "D":
                        out.append(({"u": "user", "a": "assistant"}.get(edit[1:], role), text))
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "x" for r, _ in out)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, "\n".join(f"{r}:{t}" for r, t in out)
    return best


def test_repairs_are_the_cheapest(turns):
    rng = random.Random(11)
    rows = [(c, rng.choice([t, t, t + 1, None]), rng.choice(["user", "assistant", "system", "tool", None]),
             rng.choice(["Yes.", "No!", "Why? ", "cut", " \n", None, "One.", "Two."])) for c in range(40) for t in range(rng.randint(1, 3))]
    ids = turns(rows).select("conv_id").union(turns([(99, 0, "", "")]).select("conv_id")).distinct()
    got = {r["conv_id"]: r.asDict() for r in conversation_repair.repair_report(turns(rows), ids).collect()}
    assert got.pop(99) == {"conv_id": 99, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0,
                           "audit": "", "repaired_sha256": _sha("")}
    for conv, own in itertools.groupby(rows, key=lambda r: r[0]):
        own = _ordered(own)
        cost, audit, text = _brute_force(own)
        faults, numbers = _faults(own), [t for _, t, _, _ in own if t is not None]
        initials = [r[:1] for _, _, r, _ in own]
        assert got[conv] == {
            "conv_id": conv, "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "repaired_sha256": _sha(text)}, own


def test_a_conversation_longer_than_a_block(turns, monkeypatch):
    rows = [(c, t, "assistant" if t % 2 else "user", f"Turn {t}.") for c in (1, 2) for t in range(90)]
    rows[130] = (2, 40, "user", "cut")
    monkeypatch.setattr(conversation_repair, "_BLOCK", 16)
    got = {r["conv_id"]: r for r in conversation_repair.repair_report(turns(rows), turns(rows).select("conv_id").distinct()).collect()}
    assert (got[1]["cost"], got[1]["audit"]) == (0, "K" * 90)
    assert (got[2]["cost"], got[2]["audit"].count("D")) == (4, 2)
    assert conversation_repair.repair_report(turns([]), turns([]).select("conv_id")).collect() == []
