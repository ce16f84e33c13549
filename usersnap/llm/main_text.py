"""The main text of web pages, by a recurrent labeller of their text blocks.

The labeller learns from layouts that this module draws: pages with articles,
menus, sidebars, adverts, notices, forms and comments under the tag, class and
id names that sites use for them. Words are invented, so that it learns from
structure, sizes and context, and not from a language.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usersnap.llm import labeller
from usersnap.llm.pageblocks import blocks, features

#: Layouts that the labeller is trained on.
LAYOUTS = 700

#: Names that sites give to what surrounds the main text, and the tags they use.
AROUND = {
    "top": ("header div", "header site-header masthead top-bar banner logo branding"),
    "menu": ("nav div ul", "nav menu navbar navigation main-menu breadcrumb breadcrumbs links"),
    "notice": ("div section", "cookie cookie-notice consent gdpr notice alert popup modal newsletter subscribe"),
    "advert": ("div aside ins", "ad ads advert advertisement sponsored promo banner-ad adsbox"),
    "sidebar": ("aside div", "sidebar side widget related recommended popular trending share social tags"),
    "form": ("form div", "form search login signup contact-form"),
    "comments": ("section div ol", "comments comment comment-list responses discussion replies disqus"),
    "bottom": ("footer div", "footer site-footer copyright legal bottom colophon"),
}
#: Names of what holds the main text.
WITHIN = ("article article article main div section", "content article post entry main story body article-body post-content entry-content text")


def _drawn(random: np.random.Generator) -> str:
    """A page of invented words; the words of the main text start with "Q"."""
    syllables = ["la", "ren", "ti", "os", "mek", "du", "vor", "el", "sh", "an", "it", "po", "gra", "ne"]

    def word() -> str:
        return "".join(random.choice(syllables, random.integers(1, 4)))

    def sentence(low: int, high: int, main: bool) -> str:
        text = " ".join(word() for _ in range(random.integers(low, high)))
        end = random.choice([".", ".", ".", "!", "?", ""])
        return ("Q" if main else "") + text + end

    def opened(tags: str, names: str) -> tuple[str, str]:
        tag = random.choice(tags.split())
        name = random.choice(names.split())
        attribute = random.choice([f' class="{name}"', f' id="{name}"', f' class="{word()} {name}"', ""], p=[0.5, 0.2, 0.2, 0.1])
        if tag == "div" and not attribute:
            attribute = f' class="{name}"'
        return f"<{tag}{attribute}>", f"</{tag}>"

    def around(kind: str) -> str:
        start, end = opened(*AROUND[kind])
        if kind in ("menu", "sidebar", "top", "bottom") and random.random() < 0.7:
            inner = "<ul>" + "".join(f'<li><a href="/{word()}">{sentence(1, 4, False)}</a></li>' for _ in range(random.integers(1, 9))) + "</ul>"
        elif kind == "comments":
            inner = "".join(f'<{t}><b>{word()}</b><p>{sentence(3, 40, False)}</p></{t}>' for t in [random.choice(["li", "li", "div", "div", "article"])] for _ in range(random.integers(1, 6)))
        elif kind == "form":
            inner = f"<label>{word()}</label><input><button>{word()}</button>"
        else:
            inner = random.choice(["{}", "<p>{}</p>", "<span>{}</span>"]).replace("{}", sentence(1, 30, False))
        return start + inner + end

    def main() -> str:
        start, end = opened(*WITHIN)
        parts = [f"<h1>{sentence(1, 12, True)}</h1>"] if random.random() < 0.8 else []
        for _ in range(random.choice([1, 2, 4, 8, 16, 30])):
            text = sentence(1, random.choice([3, 12, 60, 150]), True)
            form = random.choice(["<p>{}</p>", "<p><b>{}</b></p>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<div>{}</div>", '<p><a href="/">{}</a></p>', "<pre>{}</pre>"], p=[0.7, 0.06, 0.06, 0.06, 0.03, 0.04, 0.02, 0.03])
            parts.append(form.replace("{}", text))
            if random.random() < 0.04:
                parts.append(around(random.choice(["advert", "sidebar", "form"])))
        return start + "".join(parts) + end

    before = [around(k) for k in ("notice", "top", "menu", "advert", "sidebar", "form") if random.random() < 0.5]
    after = [around(k) for k in ("sidebar", "comments", "advert", "form", "notice", "bottom") if random.random() < 0.5]
    inner = "".join([*before, main(), *after])
    if random.random() < 0.3:
        inner = f'<div class="{random.choice(["wrapper", "page", "container", "site"])}">{inner}</div>'
    return f"<html><head><title>{word()}</title></head><body>{inner}</body></html>"


def train_labeller(layouts: int = LAYOUTS, seed: int = 11) -> labeller.Weights:
    """Train on so many drawn layouts."""
    random = np.random.default_rng(seed)
    pages, labels = [], []
    for _ in range(layouts):
        found = blocks(_drawn(random))
        pages.append(features([b._replace(text=b.text.removeprefix("Q")) if len(b.text) > 1 else b for b in found]))
        labels.append(np.array([b.text.startswith("Q") for b in found], np.float32))
    return labeller.train(pages, labels)


def main_text(page: str, weights: labeller.Weights) -> str:
    """The main text of one page."""
    return _main_texts([page], weights)[0]


def _main_texts(pages: list[str | None], weights: labeller.Weights) -> list[str]:
    found = [blocks(page) if page else [] for page in pages]
    chances = labeller.predict(weights, [features(b) for b in found])
    return ["\n\n".join(b.text for b, chance in zip(page, row, strict=True) if chance >= 0.5) for page, row in zip(found, chances, strict=True)]


def _extracted(weights: labeller.Weights):
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = _main_texts(part.column("html").to_pylist(), weights)
                sizes = pa.array([len(t) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), sizes], names=["page_id", "url", "text", "n_chars"])

    return extract


@functools.cache
def _standard_labeller() -> labeller.Weights:
    return train_labeller()


def extract_main_text(pages: DataFrame, weights: labeller.Weights | None = None) -> DataFrame:
    """The main text of each page: without menus, notices, adverts, forms, comments and the like.

    `pages` has page_id, url and html; other columns are not read. Returns
    page_id, url, text (blocks in page order, an empty line between them) and
    n_chars. NULL or empty html, and pages without main text, give empty text.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(_extracted(weights or _standard_labeller()), "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{tables}/pages.parquet"))
