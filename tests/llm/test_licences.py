from tradelens.llm.licences import find_licences


def found_in(make_docs, texts):
    rows = find_licences(make_docs(texts)).select("doc.doc_id", "unit", "place", "licence", "dice").collect()
    return sorted((r.doc_id, r.unit, r.place, r.licence) for r in rows)


def test_notices_among_other_words_are_found(make_docs):
    texts = [
        "Copyright 2019 Acme Ltd. All rights reserved.",
        "This project is licensed under the MIT License - see the LICENSE file for details.",
        "All rights reserved.\nSome more text, all rights reserved, and an end.",
        "Nothing is reserved here, and all rights are wrong.",
        None,
        "",
    ]
    assert found_in(make_docs, texts) == [
        (0, "sentence", 1, "proprietary"),
        (1, "words", 3, "MIT"),
        (2, "line", 0, "proprietary"),
        (2, "words", 6, "proprietary"),
    ]


def test_related_licences_are_told_apart(make_docs):
    gnu = (
        "This {} is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\n"
        "the Free Software Foundation; either version {} of the License, or\n(at your option) any later version."
    )
    commons = "This work is licensed under a Creative Commons {} 4.0 International License."
    expected = {
        gnu.format("program", "General Public License", "2"): "GPL-2.0",
        gnu.format("program", "General Public License", "3"): "GPL-3.0",
        gnu.format("library", "Lesser General Public License", "2.1"): "LGPL-2.1",
        gnu.format("program", "Affero General Public License", "3"): "AGPL-3.0",
        commons.format("Attribution"): "CC-BY-4.0",
        commons.format("Attribution-NonCommercial"): "CC-BY-NC-4.0",
        commons.format("Attribution-NonCommercial-NoDerivatives"): "CC-BY-NC-ND-4.0",
        "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007": "AGPL-3.0",
    }
    rows = found_in(make_docs, list(expected))
    assert {(doc, licence) for doc, _, _, licence in rows} == set(enumerate(expected.values()))
