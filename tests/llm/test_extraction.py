"""Tests for leaf block parsing, the linear-chain CRF and extraction from unseen pages. The pages defined here are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from millwright.llm import reports
from millwright.llm.block_features import extract_block_features
from millwright.llm.crf import LinearChainCRF, forward_backward, fit_crf
from millwright.llm.dom import parse_text_blocks
from millwright.llm.extraction import extract_main_text, label_blocks, train_extractor
from tests.llm.corpora import get_physical_plan, generate_text, with_extra_columns

LABELLED_SCHEMA = "html string, main_text string"
TRANSITIONS = np.array([[0.7, -1.1], [-0.3, 1.2]])


def score_label_sequence(scores, labels) -> float:
    return np.dot(scores, labels) + sum(
        TRANSITIONS[pair] for pair in zip(labels, labels[1:])
    )


def generate_blog_page(
    seed: int, css_names: tuple[str, str, str, str]
) -> tuple[str, str]:
    blocks = [
        generate_text(5, seed),
        *(
            f"{generate_text(8 + 9 * (i + seed % 3), 100 * seed + i)}."
            for i in range(1 + seed % 5)
        ),
    ]
    body = "".join(f"<p>{block}</p>" for block in blocks[2:])
    page = f"""<div class="{css_names[0]}"><a href="/">{generate_text(2, 1)}</a></div>
        <div class="{css_names[1]}"><h1>{blocks[0]}</h1><p>{blocks[1]}</p><div id="{css_names[2]}"><p>{generate_text(20, 2)}.</p></div>
        {body}</div><div class="{css_names[3]}"><p>{generate_text(10 + 9 * (seed % 7), 3)}.</p></div>"""
    return page, "\n".join(blocks)


@pytest.fixture(scope="module")
def model(spark) -> LinearChainCRF:
    rows = [
        generate_blog_page(seed, ("menu", "post", "ad", "comments"))
        for seed in range(40)
    ]
    return train_extractor(
        spark.createDataFrame(
            [*rows, (None, "x"), ("<p>no label</p>", None)], LABELLED_SCHEMA
        )
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <b>b</b>c<br>d\n\t e</p>f<DIV>g</DIV>", ["a bc d e", "f", "g"]),
        (
            "<p>&lt;i&gt; &amp;amp; &#233;&nbsp;&eacute; 1 < 2 & 3",
            ["<i> &amp; é é 1 < 2 & 3"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c</p> -->a',
            ["a"],
        ),
        (
            '<p title="a > b" class=it\'s>x</p><p hidden>y</p><p class="hidden-xs">z<svg/>!',
            ["x", "z!"],
        ),
        ("<ul><li>a<li>b</ul></span></div>c<p>cut <a href=", ["a", "b", "c", "cut"]),
    ],
)
def test_parses_leaf_blocks(page, blocks):
    assert [block.text for block in parse_text_blocks(page)] == blocks


def test_omitted_optional_end_tags_do_not_cause_nesting():
    blocks = parse_text_blocks(
        "<article><p><b>a<br><p>b<ul><li>c<li><a href=/>d</a></ul></article>e"
    )
    assert [block.element.parent.tag for block in blocks[:4]] == [
        "article",
        "article",
        "ul",
        "ul",
    ]
    assert [block.link_share for block in blocks] == [0, 0, 0, 1, 0]


@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "p",
                "a",
                "li",
                "script",
                " x=",
                '"',
                "<!--",
                "&",
                " ",
                "/",
            ]
        )
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_blocks(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in parse_text_blocks("".join(fragments))
    )


@pytest.mark.parametrize(
    ("opening", "parts"),
    [
        ('<div id="usercomments">', ["part:comment"]),
        ('<div class="cookiebar">', ["part:notice"]),
        ('<div class="commentary address">', []),
        ("<section><h2>12 Comments</h2>", ["part:comment"]),
        ("<div><span>Advertisement</span>", ["part:advert"]),
        ("<section><h2>Comments on the method</h2>", []),
        ("<section><p>Some text.</p><h2>Comments</h2>", []),
    ],
)
def test_compound_css_names_and_leading_headings_set_part_features(opening, parts):
    features = extract_block_features(
        parse_text_blocks(
            f"<h1>Title</h1><p>{generate_text(50, 0)}</p>{opening}<p>{generate_text(20, 1)}</p>"
        )
    )
    assert [feature for feature in features[-1] if feature.startswith("part:")] == parts


def test_core_feature_prefers_text_under_title_over_longer_sibling():
    page = f"<div><h1>Title</h1><p>{generate_text(40, 0)}</p></div><div><p>{generate_text(100, 1)}</p></div>"
    assert [
        "unmarked core" in features
        for features in extract_block_features(parse_text_blocks(page))
    ] == [True, True, False]


@pytest.mark.parametrize("size", range(1, 8))
def test_viterbi_and_forward_backward_match_brute_force(size):
    scores = np.random.default_rng(size).normal(size=size)
    label_sequences = list(product((0, 1), repeat=size))
    sequence_scores = np.array(
        [score_label_sequence(scores, labels) for labels in label_sequences]
    )
    crf = LinearChainCRF(
        {str(i): score for i, score in enumerate(scores.tolist())}, TRANSITIONS.tolist()
    )
    assert (
        tuple(crf.decode([[str(i)] for i in range(size)]))
        == label_sequences[sequence_scores.argmax()]
    )
    marginals, transition_counts = forward_backward(
        np.append(scores, 9.0)[None], np.arange(size + 1)[None] < size, TRANSITIONS
    )
    assert marginals[0, :size] == pytest.approx(
        np.exp(sequence_scores) @ label_sequences / np.exp(sequence_scores).sum()
    )
    assert transition_counts.sum() == pytest.approx(size - 1)


def test_repeated_title_is_labelled_only_when_adjacent_to_article():
    texts = ["Title", "Menu", "Title", "Text", "Again", "Again", "Footer", "Title"]
    labels = label_blocks(texts, "Title\n Text\nAgain\nAgain\nNot on the page")
    assert labels == [False, False, True, True, True, True, False, False]


def test_crf_infers_ambiguous_label_from_neighbours():
    sequences = [[["on"], ["?"], ["on"]], [["off"], ["?"], ["off"]]] * 10
    crf = fit_crf(sequences, [[True] * 3, [False] * 3] * 10)
    assert [crf.decode(sequence) for sequence in sequences[:2]] == [
        [True] * 3,
        [False] * 3,
    ]


def test_small_training_set_generalizes_to_full_sample(spark, sample_dir):
    def extract_article_text(page: str) -> str:
        parts = re.split(
            r"<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    pages = reports.read_corpus_table(spark, sample_dir, "pages").collect()
    labelled_df = spark.createDataFrame(
        [(page.html, extract_article_text(page.html)) for page in pages[:40]],
        LABELLED_SCHEMA,
    )
    report_df = reports.page_texts(spark, sample_dir, labelled_df)
    expected = {
        page.page_id: (
            page.url,
            extract_article_text(page.html),
            len(extract_article_text(page.html)),
        )
        for page in pages
    }
    assert {row[0]: row[1:4] for row in report_df.collect()} == expected
    assert "Exchange" not in get_physical_plan(report_df)


def test_generalizes_to_unseen_class_names(spark, model):
    rows = [
        generate_blog_page(seed, ("topNav", "entry-content", "sponsor_1", "replies"))
        for seed in range(50, 80)
    ]
    extracted_rows = extract_main_text(
        spark.createDataFrame(rows, LABELLED_SCHEMA), model
    ).collect()
    assert [row.text for row in extracted_rows] == [
        row.main_text for row in extracted_rows
    ]


def test_handles_edge_case_pages(spark, model):
    line = f"{generate_text(30, 0)}."
    long_page = f'<div class="post">{f"<p>{line}</p>" * 20_000}'
    nested_page = f'<div class="post">{"<div>" * 50_000}<p>{line}'
    rows = [
        (None, ""),
        ("", ""),
        ("<a" * 100_000, ""),
        (long_page, "\n".join([line] * 20_000)),
        (nested_page, line),
        (nested_page, line),
    ]
    pages_df = with_extra_columns(
        spark.createDataFrame(rows, LABELLED_SCHEMA), "text", "n_blocks"
    )
    assert [
        row.text == row.main_text
        for row in extract_main_text(pages_df, model).collect()
    ] == [True] * len(rows)


def test_handles_empty_inputs(spark, model):
    empty_df = spark.createDataFrame([], LABELLED_SCHEMA)
    assert extract_main_text(empty_df, model).collect() == []
    page_df = spark.createDataFrame([("<p>a</p>", None)], LABELLED_SCHEMA)
    assert extract_main_text(page_df, train_extractor(empty_df)).first().text == ""
