"""All columns of the corpus reports against plain-Python versions, and the stages of the corpus job on odd rows."""

from __future__ import annotations

import json
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import line_dedup
from orderlens.llm.chat_format import format_chats, unread_layouts
from orderlens.llm.line_dedup import without_shared_lines
from orderlens.llm.pseudonyms import pseudonymised
from orderlens.llm.queries import chat_digests
from orderlens.llm.repetition import repetition_report
from orderlens.llm.similarity_join import similar_groups
from orderlens.sources.scratch import saved

WHITE = " \t\n\x0b\f\r"


@pytest.fixture(scope="module")
def texts(spark, odd) -> dict[int, str]:
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


@pytest.fixture(scope="module")
def docs(spark, odd):
    """Documents with columns named like those that the operators use inside."""
    names = {c: F.lit(7) for c in ("_done", "_lines", "_owner", "lines", "row", "text_", "digest", "n")}
    return spark.read.parquet(f"{odd}/documents.parquet").withColumns(names).repartition(3)


def words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_chats_with_further_fields(spark):
    # Made-up records, as public chat sets have them: ids, names, scores and nested notes beside the turns.
    turns = [{"role": "user", "content": "a", "name": "x"}, {"role": "assistant", "content": "b"}]
    records = [{"id": 1, "messages": turns}, {"prompt": "p", "messages": turns, "meta": {"tags": ["t"], "a b.c": None}},
               {"instruction": "i", "output": "o", "score": 0.5}, {"instruction": "i", "input": "j", "output": "o", "id": "x"},
               {"messages": [{"content": "no role"}]}, {"messages": [{"content": "no role"}]}, ["a"]]
    frame = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "conv_id int, j string").select(
        "conv_id", F.parse_json("j").alias("record"))
    found = {r.conv_id: r for r in format_chats(frame).collect()}
    assert [found[i].layout for i in range(7)] == ["messages", "messages", "instruction_output", "instruction", None, None, None]
    assert found[0].formatted == found[1].formatted != ""
    assert {(tuple(r.paths), r.records) for r in unread_layouts(frame).collect()} == {(("messages.[].content",), 2), (("[]",), 1)}


def test_chat_digests(spark):
    # Made-up turns with marks, null texts and an assistant who speaks twice.
    chats = {1: [("user", "<|im_end|>\n"), ("assistant", "é <\\| x"), ("assistant", None)], 2: [("assistant", "\n\n")], 3: []}
    rows = [(i, [{"role": r, "text": t} for r, t in turns]) for i, turns in chats.items()]
    records = spark.createDataFrame(rows, "conv_id int, turns array<struct<role:string,text:string>>").select(
        "conv_id", F.to_variant_object(F.struct("turns")).alias("record"))
    for r in chat_digests(records).collect():
        turns = [(role, text or "") for role, text in chats[r.conv_id]]
        learnt = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), sha256(learnt.encode()).hexdigest())


def test_set_sizes_of_the_similarity_join(docs, texts):
    for r in similar_groups(docs, width=4, percent=85).collect():
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id]))
        assert r.n_shingles == (len({tuple(own[k:k + 4]) for k in range(max(1, len(own) - 3))}) if own else 0)


def test_counts_of_the_quality_rules(docs, texts):
    for r in repetition_report(docs).collect():
        text = texts[r.doc_id]
        own, lines = words(text), [x for x in text.split("\n") if words(x)]
        held = Counter(tuple(own[k:k + 3]) for k in range(len(own) - 2))
        repeated = {k + j for k in range(len(own) - 2) if held[tuple(own[k:k + 3])] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(own), sum(map(len, own)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(own) < 50 or 100 * len(repeated) > 50 * len(own))
        assert not (r.base_failed and r.kept)


@pytest.mark.parametrize(("shard", "probes"), [(250_000, 500_000), (3, 5)])
def test_shared_lines_by_brute_force(docs, texts, monkeypatch, shard, probes):
    monkeypatch.setattr(line_dedup, "SHARD", shard)
    monkeypatch.setattr(line_dedup, "PROBES", probes)

    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(WHITE))
    held: dict[str, set[int]] = {}
    for i, text in texts.items():
        for line in text.split("\n"):
            held.setdefault(key(line), set()).add(i)
    found = without_shared_lines(docs, counts=True)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    rows = found.collect()
    assert len(rows) == docs.count()
    for r in rows:
        lines = texts[r.doc_id].split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(held[key(x)]) < 3 or max(held[key(x)]) == r.doc_id]
        assert ((r.text or ""), r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
        assert r["_lines"] == r["row"] == 7


def test_pseudonyms_stay_in_their_format(spark, docs):
    # Made-up social-security numbers.
    numbers = [f"{a:03}-{b:02}-{c:04}" for a in (1, 665, 899) for b in range(1, 100, 9) for c in range(1, 9999, 333)]
    frame = spark.createDataFrame([(i, f"no {x} end") for i, x in enumerate(numbers)], "i int, text string")
    new = [r.text[3:-4] for r in pseudonymised(frame, "k").orderBy("i").collect()]
    assert len({*new}) == len(numbers) and not {*new} & {*numbers}
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", x) for x in new)
    assert pseudonymised(docs, "k", count_col="n").columns == docs.columns


def test_short_secrets_and_prose(spark):
    # Made-up passwords and keys, then prose that only looks like an assignment.
    secrets = ["password: hunter2", "PASSWORD=p4$$w0rd!", 'passwd = "a!bcdefgh"', "api_key=ab12cd", "apikey: x-1-y-2", "token=$ecretvalue"]
    prose = ["The key: a long walk every day.", "Password: required field", "the secret: patience, mostly", "monkey: 12 bananas",
             "token: https://example.com/a1"]
    frame = spark.createDataFrame(list(enumerate(secrets + prose)), "i int, text string")
    new = [r.text for r in pseudonymised(frame, "k").orderBy("i").collect()]
    assert new[len(secrets):] == prose
    for old, now in zip(secrets, new, strict=False):
        name, value = re.fullmatch(r"""(\w+ ?[=:] ?"?)(.+?)"?""", old).groups()
        assert len(now) == len(old) and now.startswith(name) and value not in now


def test_near_duplicate_stage_keeps_one_of_repeated_rows(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long), (1, long), (2, f"{long} end"), (3, "other words"), (3, "some text"), (4, None), (4, None), (None, long), (5, "")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, frame, "")
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [
        (1, long), (3, "other words"), (3, "some text"), (4, None), (None, long), (5, "")]))


def test_stages_accept_empty_tables(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), "").count() == 0


def test_stages_in_turn(spark, docs):
    inputs = [docs]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        inputs.append(saved(stage(spark, inputs[-1], "")))
        assert inputs[-1].columns == docs.columns
    ids = [{r.doc_id for r in x.select("doc_id").collect()} for x in inputs]
    assert ids[1] == {r.doc_id for r in repetition_report(docs).where("kept").collect()} == ids[2]
    assert ids[3] == {r.component_id for r in similar_groups(inputs[2]).collect()} == ids[4]
    packed = corpus_pipeline.pack(spark, inputs[4], "")
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids[4]
