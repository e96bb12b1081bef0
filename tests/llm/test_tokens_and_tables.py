import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tradelens.llm.licences import TEMPLATES, find_licences
from tradelens.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from tradelens.llm.quality import judge_quality, text_stats
from tradelens.llm.queries import vocabulary_file
from tradelens.llm.sharding import assign_shards
from tradelens.llm.tables import written
from tradelens.llm.token_files import read_shard, with_bases, write_token_files
from tradelens.llm.toxicity import fit_toxicity, letter_costs, letter_counts, restore, toxicity

TEXTS = ["a  b", " lead", "x   y ", "é ▁ 漢字 \n\t z", "", None, "it's <|endoftext|> fine.", "word " * 3000, "\n \n q"]


def test_token_files_hold_every_document_in_order(make_docs, tmp_path):
    source = vocabulary_file("byte_bpe_50k.json").decode()
    keys = [5, 3, 8, None, 1, 0, 2, 9, 4]
    shards = with_bases(written(write_token_files(make_docs(TEXTS, keys), source, str(tmp_path), 2), "test-shards"))
    found = [d for s in shards.orderBy("shard").collect() for d in read_shard(s.path, s.width, s.base)]
    tokenizer, start = Tokenizer.from_str(source), 0
    order = sorted(zip(keys, TEXTS), key=lambda kt: (kt[0] is not None, kt[0] or 0))
    assert len(found) == len(order)
    for document, (key, text) in zip(found, order):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (document.key, document.start, document.ids.tolist()) == (key, start, ids)
        start += len(ids)


def test_pieces_decode_to_the_same_text(make_docs):
    model = vocabulary_file("piece_bpe_32k.model")
    docs = make_docs(TEXTS)
    ids = docs.select("doc_id", encode_pieces(docs["text"], model).alias("ids"))
    rows = ids.select("doc_id", decode_pieces(ids["ids"], model).alias("back")).collect()
    assert {r.doc_id: r.back for r in rows} == {i: t or "" for i, t in enumerate(TEXTS)}


def test_best_path_is_the_cheapest_of_all():
    codec = PieceCodec(vocabulary_file("piece_bpe_32k.model"))
    costs = {text: value[2] for text, value in codec.automaton.items()}

    def cheapest(text):
        best = [0.0]
        for end in range(1, len(text) + 1):
            best.append(min(best[s] + costs[text[s:end]] for s in range(end) if text[s:end] in costs))
        return best[-1]

    for text in (" international", " thonherea,", " a"):
        assert sum(costs[codec.spelt[i].decode()] for i in codec.best_path(text)) == cheapest(text)


def test_shards_are_gapless_and_grow_by_moving_rows_only_to_the_new_one(make_docs):
    docs = make_docs([str(i) for i in range(3000)], [None, *range(1, 3000)])
    old = assign_shards(docs, [1.0, 1.0, 2.0], rows_per_block=100).select("doc.doc_id", "shard", "slot").collect()
    new = {r.doc_id: r.shard for r in assign_shards(docs, [1.0, 1.0, 2.0, 1.0]).select("doc.doc_id", "shard").collect()}
    sizes = Counter(r.shard for r in old)
    for shard, size in sizes.items():
        assert sorted(r.slot for r in old if r.shard == shard) == list(range(size))
    assert 0.45 < sizes[2] / 3000 < 0.55
    assert all(new[r.doc_id] in (r.shard, 3) for r in old)


def test_licence_notices_are_found_in_lines_and_paragraphs(make_docs, prose):
    notice = TEMPLATES["MIT"][2]
    wrapped = notice[:100].rsplit(" ", 1)[0] + "\n" + notice[len(notice[:100].rsplit(" ", 1)[0]) + 1 :]
    texts = ["x\nreleased under THE MIT license!", f"{prose(9)}\n\n{wrapped}\n\n{prose(9)}", prose(80), None, "", "All rights reserved."]
    rows = find_licences(make_docs(texts)).select("doc.doc_id", "unit", "place", "licence").collect()
    # A line that holds most of a paragraph's notice matches as well as the paragraph.
    assert sorted(map(tuple, rows)) == [
        (0, "line", 1, "MIT"),
        (0, "paragraph", 0, "MIT"),
        (1, "line", 3, "MIT"),
        (1, "paragraph", 1, "MIT"),
        (5, "line", 0, "proprietary"),
    ]


def test_text_counts():
    text = "a b c a b c\nx # é\nx # é\n \n\n"
    assert text_stats(text)[:5] == (12, 12, 2, 1, 12)
    assert text_stats(None)[:5] == (0, 0, 0, 0, 0)


def test_quality_rejects_unusual_texts_only(make_docs, prose):
    texts = [*[prose(120) for _ in range(150)], " | ".join(prose(120).split()), prose(20), None, "", "same words here " * 90]
    rows = judge_quality(make_docs(texts)).select("doc.doc_id", "kept").collect()
    assert {r.doc_id for r in rows if not r.kept} == {150, 151, 152, 153, 154}


def test_disguised_words_are_restored_and_scored(make_docs, prose):
    texts = [f"{prose(20)} {'you rotten scoundrel' if i % 4 == 0 else 'you'} {prose(20)}" for i in range(400)]
    docs = make_docs(texts)
    costs = letter_costs(letter_counts(docs).toPandas())
    assert [restore(w, costs) for w in ("sc0undr3l", "scoundreeeel", "s.c.o.u.n.d.r.e.l")] == ["scoundrel"] * 3
    labelled = docs.selectExpr("text", "int(doc_id % 4 = 0) as toxic")
    model = fit_toxicity(docs, labelled)
    new = make_docs(["what a sc0undr3l", "that s c o u n d r e l", "a quiet garden", None])
    scores = {r.doc_id: r.s for r in new.select("doc_id", toxicity(new["text"], new, model).alias("s")).collect()}
    assert scores[0] > 0.5 and scores[1] > 0.5 and scores[2] < 0.5 and scores[3] < 0.5


@pytest.mark.parametrize("rows", ["all", "none"])
def test_pipeline_stages_take_odd_and_empty_tables(spark, odd_dir, rows):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    docs = docs if rows == "all" else docs.limit(0)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = written(stage(spark, docs, odd_dir), "test-stage")
        assert out.dtypes == docs.dtypes, name
        docs = out
    last = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir).toPandas()
    assert np.all(last["exact"]) and (len(last) > 500) == (rows == "all")
