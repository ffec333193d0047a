"""Filter audit, whole-document packing and target resampling against brute-force versions."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tractshift.llm import word_encoder
from tractshift.llm.best_fit import pack_whole, plan_sequences
from tractshift.llm.filter_audit import filter_interactions, shapley_weights
from tractshift.llm.target_sampling import resample_towards

#: Made-up odd texts.
ODD = [None, "", " \t\n", "ÄÖ ä ö Σας", "A" * 5000, "word " * 3000, "a\nb\n\nc d\r\ne", "one\ntwo three\nfour", "x#y &",
       "<|endoftext|> a<|endoftext|>b", "中文字 中文", "a\x1cb \x1f c\x85d e", "é 'S don'T WE'LL", "\U0001F600 \U0001F600"]


def _texts(n: int) -> list[str | None]:
    random.seed(n)
    words = [random.choice(["river", "Stone", "LIGHT", "blue", "grün", "42", "x-ray", "a"]) + str(random.randrange(30)) for _ in range(200)]
    texts = [random.choice([" ", "\n", ", "]).join(random.choices(words, k=random.choice([3, 19, 20, 49, 50, 90, 400]))) for _ in range(n)]
    return texts + texts[:n // 4] + ODD + ODD[3:6]


def _docs(spark, n: int):
    rows = [(i * 3 + 1, text, random.choice(["a", "b", None]), 7) for i, text in enumerate(_texts(n))]
    random.shuffle(rows)
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, n int")


def test_shapley_weights_are_means_over_all_orders():
    random.seed(1)
    value = [0] + [random.randrange(100) for _ in range(31)]
    for i, row in enumerate(shapley_weights(5)):
        gains = 0
        for order in permutations(range(5)):
            before = sum(1 << j for j in order[:order.index(i)])
            gains += value[before | 1 << i] - value[before]
        assert gains == sum(w * v for w, v in zip(row, value))


def test_filters_in_every_order(spark):
    rows, docs = _docs(spark, 120)
    labels = [(r[0], random.choice([0, 1, None]), random.choice([0, 1])) for r in rows if random.random() < 0.7]
    found = filter_interactions(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found.collect()}
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    seen, failing = set(), {}
    for doc, text, source, _ in sorted(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = "A" * (len(words) < 50) + "B" * (100 * len(set(words)) < 65 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 5 * len(text)) + "D" * bool(re.search("[#$%&*|]", text)) + "E" * (text in seen)
        seen.add(text)
        failing.setdefault(source or "", {})[doc] = set(fails)
    wanted, removals = {}, Counter()
    for part, own in failing.items():
        for order in permutations("ABCDE"):
            left = dict(own)
            for step, name in enumerate(order, 1):
                gone = {d for d, fails in left.items() if name in fails}
                left = {d: fails for d, fails in left.items() if d not in gone}
                redundant = sum(name in fails for fails in own.values()) - len(gone)
                removals[part, name] += len(gone)
                wanted[part, "".join(order), step] = (len(left), len(gone), redundant, sum(f == {name} for f in own.values()),
                                                      len(gone & good), len(gone & toxic))
    assert found == {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in wanted.items()}
    assert filter_interactions(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_plan_uses_every_piece_and_wastes_little():
    random.seed(2)
    for _ in range(40):
        window = random.choice([1, 7, 64, 512])
        counts = dict(Counter(min(window, int(random.expovariate(4 / window)) + 1) for _ in range(random.choice([0, 1, 5, 3000]))))
        plan = plan_sequences(counts, window)
        used, total = Counter(), 0
        for held, times in plan:
            assert sum(held) <= window and times > 0
            used.update({n: k * times for n, k in Counter(held).items()})
            total += times
        least = -(-sum(n * k for n, k in counts.items()) // window)
        assert used == counts and total <= least + (1 if sum(counts.values()) > 1000 else 2)
    assert sum(t for _, t in plan_sequences({600: 10**9, 424: 10**9, 1000: 10**9 + 1}, 1024)) == 2 * 10**9 + 1
    assert plan_sequences({4: 3, 3: 3, 2: 3, 1: 3}, 10) == [([4, 4, 2], 1), ([4, 3, 3], 1), ([3, 2, 2, 1, 1, 1], 1)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")
def test_words_encode_as_whole_texts_do():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, whole = word_encoder.WordEncoder(path), Tokenizer.from_file(path)
    every = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts = ["a" + c + "b " + c + " 's" for c in every[:0x3100]] + ["x".join(every[i:i + 500]) for i in range(0, len(every), 500)]
    for text in [*filter(None, _texts(50)), *texts]:
        for _ in range(2):
            assert np.frombuffer(own.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")
def test_whole_documents_in_sequences(spark):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows, docs = _docs(spark, 150)
    found = pack_whole(docs, window=1024, keep_ids=True).collect()
    wanted = {i: whole.encode(text or "", add_special_tokens=False).ids + [0] for i, text, *_ in rows}
    pieces = {(r.doc_id, r.piece): r for r in found}
    assert len(pieces) == len(found) == sum(-(-len(ids) // 1024) for ids in wanted.values())
    for r in found:
        ids = np.array(wanted[r.doc_id][1024 * r.piece:1024 * (r.piece + 1)], "<u4").tobytes()
        assert (r.start, r.length, r.ids_crc32, bytes(r.ids)) == (1024 * r.piece, len(ids) // 4, zlib.crc32(ids), ids)
    sequences = {}
    for r in sorted(found, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 1024 and len(sequences) <= -(-sum(map(len, wanted.values())) // 1024) + 1
    assert pack_whole(docs.limit(0)).count() == 0


def _features(text: str | None) -> list[str]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_resampling_towards_a_target(spark):
    rows, docs = _docs(spark, 300)
    target = ["river7 stone3\nblue1 " * 9, "Stone3, light8", None]
    found = resample_towards(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=15)
    corpus, goal = (Counter(zlib.crc32(f.encode()) % 10000 for t in texts for f in _features(t)) for texts in ([r[1] for r in rows], target))
    s_all, t_all, wanted = sum(corpus.values()), sum(goal.values()), {}
    for doc, text, *_ in rows:
        own = _features(text)
        weight = 0
        for f in own:
            s, t = (c[zlib.crc32(f.encode()) % 10000] for c in (corpus, goal))
            weight += math.floor(1000 * math.log((t + 1) * (s_all + 10000) / ((s + 1) * (t_all + 10000))))
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        wanted[doc] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    able = sorted((d for d in wanted if wanted[d][0] >= 57), key=lambda d: (-wanted[d][2], d))
    ranks = {d: i for i, d in enumerate(able[:len(able) * 15 // 100], 1)}
    assert len(ranks) > 20
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == {d: (*w, ranks.get(d)) for d, w in wanted.items()}
    empty = resample_towards(docs.limit(0), docs.limit(0))
    assert empty.count() == 0
    nameless = resample_towards(docs.withColumn("doc_id", F.lit(None)), docs.limit(0)).where("rank is not null or score is not null")
    assert nameless.count() == 0
