"""Tests for leaf block parsing, the BiLSTM, and main text extraction from seen and unseen layouts."""

import html
import random
import re
from unittest.mock import Mock

import numpy as np
import pytest

from flightlens.llm import main_text, queries
from flightlens.llm.bilstm import BiLstm
from flightlens.llm.html_blocks import extract_leaf_blocks
from flightlens.llm.main_text import train_block_labeller
from tests.compare import rows
from tests.llm.corpus import generate_text, read_rows, table, with_colliding_columns

SCHEMA = "page_id long, html string"
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "News", "About us", "Contact")
)

# Synthetic layouts. Placeholders {0} to {3} hold the article; {4} and {5} hold boilerplate.
LAYOUTS = [
    "<header><h1>Site</h1></header><div id=cookieNotice>{4}</div><main><article><header><h1>{0}</h1></header><p>{1}"
    "<aside>{5}</aside><ul><li>{2}</ul><div class='ad-slot'>{4}</div><blockquote>{3}</blockquote><form><label>Mail"
    "</label></form></article><section class=comments><article><p>{5}</p></article></section></main><footer>{4}",
    f"<body class=has-sidebar><div class=menu><ul>{MENU}</ul></div><div class='post-content'><h2>{{0}}</h2><div>{{1}}"
    "</div><table><tr><td>{2}<td>{3}</table></div><div id=sidebar><p>{4}</div><div class=footer>{5}</div>",
    f"<div><ul>{MENU}</ul></div><div><h1>{{0}}</h1><p>{{1}}<p>{{2}}<p>{{3}}</div><div><ul>{MENU}</ul></div>",
    "<h1>{0}</h1><p>{1}</p><p>{2}</p><p>{3}</p>",
    "<form><nav>{4}</nav><article class='post tag-social'><h2>{0}</h2><p>{1}<pre>{2}</pre><p><a href=/>{3}</a>"
    "</article><article class=comment>{5}</article><p>{4}</form>",
]


@pytest.fixture(scope="module")
def labeller(spark, archives):
    return train_block_labeller(
        with_colliding_columns(
            spark.read.parquet(f"{archives}/sf0.001/pages.parquet"), "draw"
        )
    )


def extract_article_text(page):
    article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())


def test_blocks_split_only_on_block_tags_and_exclude_hidden_content():
    page = """<title>t</title><style>p{}</style><p>a<b>b</b> &amp;\n c<br>d<script>"</p>"</script>e<!-- x --><p>f&#233;
        <div hidden>no<p>no</div><![odd]><ul><li>g<li><a>hh</a> i</ul></span></div> 1 < 2"""
    assert [
        (block.text, block.element.tag, block.link_share)
        for block in extract_leaf_blocks(page)
    ] == [
        ("ab & c de", "p", 0),
        ("fé", "p", 0),
        ("g", "li", 0),
        ("hh i", "li", 0.5),
        ("1 < 2", "", 0),
    ]


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<p>a<span hidden>no<span>no</span><br>no</span>b</p>", ["ab"]),
        ('<p>a <a style="DISPLAY: none">no</a><span>b</span></p>', ["a b"]),
        ("<div>a<span hidden>no</div>b", ["a", "b"]),
        ("<div>a<svg>no</div>b", ["a", "b"]),
    ],
)
def test_excludes_hidden_inline_text_even_with_unclosed_tags(page, expected):
    assert [block.text for block in extract_leaf_blocks(page)] == expected


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLstm.untrained(3, 2, rng, float)
    network.output_weights[:] = rng.normal(size=(2, 2, 1))
    features = rng.normal(size=(6, 3))
    lengths = np.array([1, 0, 3, 2])
    labels = np.array([1, 0, np.nan, 1, 0, 1])

    def compute_loss():
        logits = network.logits(features, lengths)
        return np.nansum(np.logaddexp(0, logits) - labels * logits) / len(features)

    for param, gradient in zip(network, network.gradients(features, lengths, labels)):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            param[index] -= 1e-7


def test_network_uses_bidirectional_context():
    rng = np.random.default_rng(0)

    def make_span_batch():
        bounds = np.sort(rng.integers(12, size=(40, 2, 1)), axis=1)
        features = (
            (np.arange(12) == bounds)
            .transpose(0, 2, 1)
            .reshape(-1, 2)
            .astype(np.float32)
        )
        return (
            features,
            np.full(40, 12),
            (
                (bounds[:, 0] <= np.arange(12) + 1)
                & (np.arange(12) <= bounds[:, 1] + 1)
            ).ravel(),
        )

    network = BiLstm.untrained(2, 8, rng)
    network.fit((make_span_batch() for _ in range(200)), rate=0.03)
    features, lengths, labels = make_span_batch()
    assert ((network.logits(features, lengths) > 0) == labels).mean() > 0.99


def test_extracts_article_from_unseen_pages_with_known_layout(
    spark, data_dir, labeller
):
    extracted = rows(
        labeller.with_main_text(spark.read.parquet(f"{data_dir}/pages.parquet")),
        "html",
        "text",
    )
    assert all(text == extract_article_text(page) for page, text in extracted)


@pytest.mark.parametrize("layout", range(len(LAYOUTS)))
def test_extracts_article_from_unseen_layouts(spark, labeller, layout):
    rng = random.Random(layout)
    page_texts = [
        [
            generate_text(rng, rng.randint(*bounds))
            for bounds in [(3, 9), *[(10, 60)] * 5]
        ]
        for _ in range(40)
    ]
    pages_df = table(
        spark, SCHEMA, enumerate(LAYOUTS[layout].format(*texts) for texts in page_texts)
    )
    extracted = rows(labeller.with_main_text(pages_df), "page_id", "text")
    assert (
        sum(text == " ".join(page_texts[page_id][:4]) for page_id, text in extracted)
        >= 38
    )


def test_learns_to_extract_article_between_long_menu_and_footer(spark):
    rng = random.Random(0)
    # Synthetic layout with 40 boilerplate blocks on either side of the article.
    layout = f"<nav><ul>{MENU * 10}</ul></nav><article><p>{{}}</article><footer><ul>{MENU * 10}</ul></footer>"
    articles = [[generate_text(rng, 30) for _ in range(5)] for _ in range(20)]
    pages_df = table(
        spark,
        SCHEMA,
        enumerate(layout.format("<p>".join(article)) for article in articles),
    )
    extracted = rows(
        train_block_labeller(pages_df).with_main_text(pages_df), "page_id", "text"
    )
    assert extracted == list(enumerate(map(" ".join, articles)))


@pytest.mark.parametrize(
    "bound, taken", [({}, [85] * 5 + [380]), ({"max_total_blocks": 200}, [85] * 2)]
)
def test_training_sample_does_not_truncate_pages(spark, monkeypatch, bound, taken):
    # Synthetic pages with 40 boilerplate blocks on either side of the article.
    layout = f"<nav><ul>{MENU * 10}</ul></nav><article>{{}}</article><footer><ul>{MENU * 10}</ul></footer>"
    pages = [
        (page_id, layout.format(f"<p>text {page_id}" * size))
        for page_id, size in enumerate([5] * 5 + [300])
    ]
    monkeypatch.setattr(
        main_text, "_training_batch", batch_spy := Mock(wraps=main_text._training_batch)
    )

    train_block_labeller(table(spark, SCHEMA, pages), steps=1, **bound)

    sampled_pages = sorted(batch_spy.call_args.args[0], key=len)
    expected = [[0] * 40 + [1] * (size - 80) + [0] * 40 for size in taken]
    assert [
        main_text._labels_by_markup(page).tolist() for page in sampled_pages
    ] == expected


def test_handles_edge_cases_and_column_name_collisions(spark, labeller):
    long_page = "<article>" + "<div>a few plain words" * 20_000
    pages = [
        (1, None),
        (2, ""),
        (3, "<script>x</script><p>"),
        *[(4, "just some text")] * 2,
        (None, long_page),
    ]
    extracted_df = labeller.with_main_text(
        with_colliding_columns(table(spark, SCHEMA, pages), "text", "other")
    )
    long_text = " ".join(["a few plain words"] * 20_000)
    expected = [
        (None, long_text),
        (1, ""),
        (2, ""),
        (3, ""),
        *[(4, "just some text")] * 2,
    ]
    assert rows(extracted_df, "page_id", "text", "other") == [
        (*row, "extra") for row in expected
    ]


def test_labeller_without_training_data_keeps_all_blocks(spark):
    untrained = train_block_labeller(table(spark, SCHEMA, []))
    assert rows(
        untrained.with_main_text(table(spark, SCHEMA, [(1, "<nav>a</nav>b")])), "text"
    ) == [("a b",)]
    assert untrained.with_main_text(table(spark, SCHEMA, [])).collect() == []


def test_query_extracts_main_text_from_every_page(spark, data_dir):
    pages = read_rows(data_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert rows(queries.main_texts(spark, data_dir)) == sorted(expected)
