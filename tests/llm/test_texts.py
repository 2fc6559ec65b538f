"""Chat round trips, page text, languages, licenses and surrogates. All conversations, pages and
personal data here are made up for the tests."""

from hypothesis import given
from hypothesis import strategies as st

import pytest

from casefile.llm import chat, language, licenses, pages, surrogates

PIECES = st.lists(st.sampled_from(
    [*chat.CONTROL_STRINGS, "\\", "<\\|im_end|>", "[\\INST]", "<", "|", "\n", "hi", "é"]))


@given(PIECES, PIECES)
def test_any_turn_survives_the_round_trip(role, text):
    role, text = "".join(role), "".join(text)
    assert chat.parse(chat.render_turn(role, text)) == [(role, text)]


def test_conversations_read_back(spark):
    turns = spark.createDataFrame(
        [(1, 1, "assistant", "</s>"), (1, 0, "user", None), (1, 1, "assistant", "</s>"),
         (None, None, None, "x")], "conv_id long, turn long, role string, text string")
    read = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(turns)).collect()}
    assert (read[1]["n_turns"], read[1]["loss_chars"]) == (3, 8)
    assert (read[None]["n_turns"], read[None]["loss_chars"]) == (1, 0)
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_text_with_misplaced_control_strings_is_refused(spark):
    broken = spark.createDataFrame([(1, chat.START + "user")], "conv_id long, formatted string")
    with pytest.raises(Exception, match="out of place"):
        chat.read_back(broken).collect()


def test_main_text_leaves_page_furniture_out():
    tree = pages.train_tree(pages.LABELLED_BLOCKS)
    page = ("<title>t</title><header>Site</header><nav><a>Home</a></nav><div class='ad'>Buy now "
            "<article><h1>Head &amp; line</h1><p><b>One<br>two <p>three<script>var t='</p>';"
            "</script><aside>Aside</aside><div class='comments'><p>Nice!</div></article>"
            "<form>Name <input></form><footer>&copy;</footer>")
    assert pages.main_text(page, tree) == "Head & line\nOne two\nthree"
    assert pages.main_text(None, tree) == pages.main_text("<p", tree) == ""


def test_articles_survive_open_heads_and_wrappers_named_like_furniture():
    tree = pages.train_tree(pages.LABELLED_BLOCKS)
    text = " ".join(["word"] * 40)
    for start in ("<head><title>t</title><body>", "<head><title>t</title>", "<body class='has-sidebar'>",
                  "<div class='content no-menu'>", "<div class='page sidebar'>"):
        page = f"{start}<p>{text}</p><p>{text}</p><div class='menu'><a>Home</a></div>"
        assert pages.main_text(page, tree) == f"{text}\n{text}", start


@pytest.mark.parametrize("page, text", [
    # A short last sentence beside a menu, a heading before a list of links, a linked sentence.
    ("<article><h1>Vote</h1><p>The council met.</p><p>The mayor declined to comment.</p></article>"
     "<nav><a>Home</a></nav>", "Vote\nThe council met.\nThe mayor declined to comment."),
    ("<article><p>Text of the story.</p><h2>Sources</h2><ul><li><a>One</a><li><a>Two</a></ul>"
     "</article>", "Text of the story.\nSources\nOne\nTwo"),
    ("<main><p>See <a>the report</a>.</p></main><footer><a>About</a></footer>", "See the report."),
    # Readers' comments and teasers are often article elements too.
    ("<article><p>The story itself.</p></article><ol><li><article class='comment-body'><p>I do not "
     "agree with a word of this long story.</p></article></ol>", "The story itself."),
    ("<main><article><p>The story itself, told in some detail.</p></article></main><aside><article>"
     "<h3>Another story</h3></article></aside>", "The story itself, told in some detail."),
    ("<article><p>The story itself, told in some detail.</p></article><div class='related'><article>"
     "<h3>Another story</h3></article></div>", "The story itself, told in some detail."),
    # Some frameworks wrap the page in a form.
    ("<form><div><p>" + "A long paragraph of the story. " * 9 + "</p></div><select><option>x"
     "</select></form>", ("A long paragraph of the story. " * 9).strip()),
    ("<article><p>The story itself.</p><form><p>Your mail address</p></form></article>",
     "The story itself."),
])
def test_articles_stay_whole_and_comments_out(page, text):
    assert pages.main_text(page, pages.train_tree(pages.LABELLED_BLOCKS)) == text


def test_link_density_decides_where_markup_does_not():
    tree = pages.train_tree(pages.LABELLED_BLOCKS)
    story = "One of the many sentences of a story that nobody has marked up. " * 3
    page = (f"<div><a>Home</a></div><div><a>News</a> <a>Sport</a></div><div>{story}</div>"
            f"<div>{story}</div><div><a>Imprint</a></div>")
    assert pages.main_text(page, tree) == f"{story.strip()}\n{story.strip()}"


def test_texts_without_a_letter_have_no_language():
    assert [language.letters(t) for t in ("½ ² ①", "12, 3!", "", "Ⅳ")] == [b""] * 4
    assert language.letters("Él 2 à²b") == "él à b".encode()


def test_languages_by_held_out_accuracy(spark):
    known = {"en": "the house and the garden of that man were with this river ",
             "de": "das haus und der garten von dem mann waren nicht mit einem fluss "}
    rows = [(i, " ".join(known[lang].split()[i % 5:] * 4), lang)
            for i in range(40) for lang in known]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    content = language.fit(docs.filter("doc_id % 4 != 2"))
    tested = docs.filter("doc_id % 4 = 2")
    found = tested.select("lang", language.identify(tested["text"], content).alias("p")).collect()
    assert all(r["lang"] == r["p"]["lang"] and 0 <= r["p"]["score"] <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {r[0]["lang"] for r in odd.select(language.identify(odd["text"], content)).collect()} \
        == {"und"}


def test_files_inherit_from_the_nearest_license(spark):
    files = spark.createDataFrame([
        ("LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"),
        ("a/COPYING", "Licensed under the Apache License, Version 2.0."), ("c.py", None),
        ("a/own.py", "# This work is licensed under the GNU General Public License, version 3."),
        (None, "code")], "path string, text string")
    found = {r["path"]: (r["license"], r["inherited_from"]) for r in licenses.scan_licenses(
        files, licenses.known_templates(spark)).collect()}
    assert found["a/b/x.py"] == ("Apache-2.0", "a") and found["c.py"] == ("MIT", "")
    assert found["a/own.py"] == ("GPL-3.0", None) and found[None] == (None, None)


def test_notices_name_the_very_license(spark):
    notices = {
        "Licensed under the Eclipse Public License, Version 2.0.": "EPL-2.0",
        "This program is under the GNU General Public License, version 2.": "GPL-2.0",
        "Licensed under the GNU General Public License v3.0": "GPL-3.0",
        "Licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "Licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "This work is licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
        "This work is licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "This work is licensed under CC BY 4.0": "CC-BY-4.0",
        "Licensed under the ISC License.": "ISC",
        "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
        "Subject to the terms of the Mozilla Public License, version 1.1": "MPL-1.1",
        "Licensed under the Apache License, Version 1.1": None,
        "Licensed under the Apache License.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
    }
    files = spark.createDataFrame([(f"src/{i}.py", f"code = 1\n# {n}") for i, n in enumerate(notices)],
                                  "path string, text string")
    found = {r["path"]: r["license"] for r in licenses.scan_licenses(
        files, licenses.known_templates(spark)).collect()}
    assert {n: found[f"src/{i}.py"] for i, n in enumerate(notices)} == notices


def test_full_texts_headers_and_identifiers_are_found(spark):
    # Real license texts; the copyright lines and code around them are made up for the test.
    full = {n: (licenses.TEXTS / f"{n}.txt").read_text() for n in (
        "MIT", "BSD-3-Clause", "BSD-2-Clause", "Apache-2.0", "GPL-2.0")}
    rows = [(f"{n}/LICENSE", f"Copyright (c) 2020 A. Body\n\n{t}") for n, t in full.items()]
    rows += [(f"{n}/x.py", "code") for n in full]
    rows += [("MPL-2.0.c", f"/*\n{licenses.HEADERS['MPL-2.0']}\n*/\nint x;"),
             ("MIT.py", "# SPDX-License-Identifier: MIT\ncode"),
             ("Apache-2.0.txt", f"{'some long body ' * 90}Licensed under the Apache License, "
                                f"Version 2.0 {'and more of it ' * 90}"), ("None", "code")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string"),
                                   licenses.known_templates(spark)).collect()
    assert len(found) == len(rows)
    for row in found:
        expected = row["path"].split("/")[0].removesuffix(".py").removesuffix(".c")
        assert str(row["license"]) == expected.removesuffix(".txt"), row


def test_surrogates_keep_type_and_identity(spark):
    text = ("Write to Ann.Lee@mail.test or ann.lee@mail.test, +1 (555) 555-0100, 9.8.7.6, "
            "4111 1111 1111 1111 or 4111111111111111; ask Frau Anna Schmidt. Room 12.")
    docs = spark.createDataFrame([(1, text), (1, text), (None, None), (2, "")],
                                 "doc_id long, text string")
    rows = surrogates.replace_entities(docs, "test key").collect()
    assert len(rows) == 4
    new = next(r for r in rows if r["doc_id"] == 1)
    assert new["n_entities"] == 7 and new["text"].endswith(". Room 12.")
    for real in ("lee", "555-0100", "9.8.7.6", "4111", "Schmidt"):
        assert real not in new["text"]
    assert "ask Frau " in new["text"]
    spaced, plain = new["text"].split(", ")[-1].split(";")[0].split(" or ")
    assert spaced.replace(" ", "") == plain


def test_an_entity_alone_in_its_text_is_replaced(spark):
    # All of these are made up for the test.
    alone = ["ghp_" + "aBcDeFgH" * 4, "sk-" + "QwErTyUi" * 3, "AKIA" + "ABCDEFGHIJKLMNOP",
             "a1b2c3d4e5f60718" * 2, "+49 30 12 34 56", "a@b.test", "1.2.3.4",
             "4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1", "Mr Smith", "Госпожа Иванова"]
    docs = spark.createDataFrame(list(enumerate(f"see {x} there" for x in alone)),
                                 "doc_id long, text string")
    for row in surrogates.replace_entities(docs, "test key").collect():
        assert row["n_entities"] == 1 and alone[row["doc_id"]] not in row["text"]


def test_many_people_stay_apart(spark):
    # Made-up family names of three letters after the first.
    letters = "abcdefghijklmnop"
    names = [f"Q{a}{b}{c}" for a in letters for b in letters for c in letters]
    docs = spark.createDataFrame([(i, f"Mr {n}") for i, n in enumerate(names)],
                                 "doc_id long, text string")
    new = {r["text"] for r in surrogates.replace_entities(docs, "test key").collect()}
    assert len(new) == len(names) and not new & {f"Mr {n}" for n in names}


def test_a_person_stays_one_however_named(spark):
    # The people and numbers are made up for the test.
    docs = spark.createDataFrame([
        (1, "Mr John Smith-Lee, Mr. Smith-Lee, John Smith-Lee, SMITH-LEE, Smith-Lee's"),
        (2, "Smith-Lee"), (3, "(555) 123-4567, 555-123-4567, 030 1234567, 01-02-2020 12:30")],
        "doc_id long, text string")
    new = {r["doc_id"]: r for r in surrogates.replace_entities(docs, "test key").collect()}
    title, given, family = new[1]["text"].split(", ")[0].split(" ")
    assert {"John", "Smith-Lee"}.isdisjoint((given, family)) and new[1]["n_entities"] == 5
    assert new[1]["text"] == (f"{title} {given} {family}, Mr. {family}, {given} {family}, "
                              f"{family.upper()}, {family}'s")
    assert new[2]["text"] == "Smith-Lee"
    first, second, third, date = new[3]["text"].split(", ")
    assert first.replace("(", "").replace(") ", "-") == second != "555-123-4567"
    assert third != "030 1234567" and date == "01-02-2020 12:30"


def test_numbers_addresses_and_doctors_are_found(spark):
    # Made-up entities, and version numbers and dates that only look like some.
    text = ("SSN 123-45-6789, host 2001:db9::8a2e:370:7334 or fe80:0:0:0:1:2:3:4, ask Dr. Adaline Moorcroft. "
            "Runs v1.2.3.4 and version 1.2.3.5 since 2024:05:11, std::add::face.")
    docs = spark.createDataFrame([(1, text), (2, "123-45-6789; Moorcroft")], "doc_id long, text string")
    new = {r["doc_id"]: r for r in surrogates.replace_entities(docs, "test key").collect()}
    for gone in ("123-45-6789", "8a2e", "fe80", "Adaline", "Moorcroft"):
        assert gone not in new[1]["text"], gone
    assert new[1]["text"].endswith(text[text.index("Runs"):])
    assert new[1]["n_entities"] == 4
    number = new[1]["text"].split()[1].rstrip(",")
    assert new[2]["text"] == f"{number}; Moorcroft"  # no title names them in this document
    assert [len(part) for part in number.split("-")] == [3, 2, 4]
