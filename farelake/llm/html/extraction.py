"""Extract a page's main text by classifying its blocks as content or boilerplate.

A logistic classifier scores each block's log-odds of being content. Pairwise penalties encourage
blocks that are adjacent or share a container to take the same label, so a short line between
paragraphs is kept and a long one between menus is dropped. A minimum cut gives the labelling with
the lowest total cost.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farelake.llm.batches import map_slices
from farelake.llm.columns import sanitize_text
from farelake.llm.fitting import collect_deterministic_sample, fit_logistic_regression
from farelake.llm.html.blocks import Block, Region
from farelake.llm.html.examples import generate_synthetic_pages
from farelake.llm.html.layout import extract_blocks, find_largest_container
from farelake.llm.html.min_cut import solve_min_cut

# Heuristic weights, in log-odds of content per unit of each feature. Training starts from these.
PRIOR_WEIGHTS = {
    "bias": -3.0,
    "log_words": 0.9,
    "sentence": 0.6,
    "link_share": -5.0,
    "copyright": -4.0,
    "paragraph": 1.2,
    "heading": 1.2,
    "headline": 2.0,
    "landmark": 4.0,
    "beside_landmark": -5.0,
    "beside_story": -8.0,
    "largest_container": 1.5,
    "furniture": -20.0,
    "header": -10.0,
    "article_headline": 8.0,
    "form": -14.0,
}
# Log-odds are scaled and rounded to integer costs so that the max-flow computation is exact.
_COST_SCALE = 1000
_NUM_SYNTHETIC_PAGES = 300
_PRIOR_PENALTY = 0.3
_COPYRIGHT_MARKERS = ("©", "Copyright ", "(c) ")


@dataclass(frozen=True)
class ContentModel:
    """Classifier weights and label mismatch penalties for adjacent and same-container blocks."""

    weights: Mapping[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)
    adjacent_tie: float = 0.4
    container_tie: float = 0.8

    def main_text(self, html: str) -> str:
        """Return the text of a page's content blocks, joined by spaces."""
        blocks = extract_blocks(html)
        scores = [
            round(
                _COST_SCALE
                * sum([self.weights[name] * x for name, x in features.items()])
            )
            for features in _extract_features(blocks)
        ]
        labels = solve_min_cut(scores, self._ties(blocks))
        return " ".join(
            block.text for block, is_content in zip(blocks, labels) if is_content
        )

    def fitted(self, labelled_df: DataFrame, max_pages: int = 1000) -> "ContentModel":
        """Return a copy fine-tuned on up to `max_pages` rows of `html` and its main `text`."""
        pages_df = labelled_df.select(
            *(sanitize_text(name).alias(name) for name in ("html", "text"))
        )
        return self.trained_on(collect_deterministic_sample(pages_df, max_pages))

    def trained_on(self, pages: Iterable[tuple[str, str]]) -> "ContentModel":
        """Return a copy fine-tuned on (HTML, main text) pairs."""
        examples = []
        for html, text in pages:
            blocks = extract_blocks(html)
            content = f" {' '.join(text.split())} "
            for block, features in zip(blocks, _extract_features(blocks)):
                sign = 1 if f" {block.text} " in content else -1
                examples.append(
                    [sign * features.get(name, 0.0) for name in self.weights]
                )
        prior = np.array(list(self.weights.values()))
        fitted_weights = fit_logistic_regression(
            np.reshape(examples, (-1, len(prior))), _PRIOR_PENALTY, prior
        )
        return replace(self, weights=dict(zip(self.weights, fitted_weights.tolist())))

    def _ties(self, blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
        last_index_by_container: dict[Region, int] = {}
        for index, block in enumerate(blocks):
            if index:
                yield index - 1, index, round(_COST_SCALE * self.adjacent_tie)
            if block.container in last_index_by_container:
                yield last_index_by_container[block.container], index, round(
                    _COST_SCALE * self.container_tie
                )
            last_index_by_container[block.container] = index


@cache
def default_model() -> ContentModel:
    """Return a model trained on synthetic pages in common layouts."""
    pages = generate_synthetic_pages(_NUM_SYNTHETIC_PAGES)
    labelled_pages = (
        (page, " ".join(block.text for block in extract_blocks(content)))
        for page, content in pages
    )
    return ContentModel().trained_on(labelled_pages)


def extract_main_text(
    pages_df: DataFrame, model: ContentModel | None = None, html_column: str = "html"
) -> DataFrame:
    """Add or replace a `text` column with the main text extracted from each full page.

    The main text is the article and its headline, excluding menus, headers, footers, sidebars,
    notices, ads, forms, scripts, styles, markup and reader comments. No shuffle is required.

    Null, empty or boilerplate-only pages produce empty text. Malformed markup is parsed on a
    best-effort basis. A block is dropped if both labels have the same cost. Rows are processed
    independently, so duplicate rows get the same text and empty input produces empty output.
    """
    model = model or default_model()

    def extract_batch(html_batch: pa.Array) -> list[str]:
        return [model.main_text(html) for html in html_batch.to_pylist()]

    return pages_df.withColumn(
        "text", map_slices(extract_batch, "string", sanitize_text(html_column))
    )


def _extract_features(blocks: list[Block]) -> Iterator[dict[str, float]]:
    """Yield the classifier features for each block, including page-relative features."""
    candidates = [
        block for block in blocks if block.cues.isdisjoint(("furniture", "beside"))
    ]
    candidate_cues = frozenset().union(*(block.cues for block in candidates))
    landmark = next((cue for cue in ("article", "main") if cue in candidate_cues), None)
    # Some sites wrap the whole page in one form, which makes the form cue uninformative.
    use_form_cue = (
        any("form" not in block.cues for block in blocks)
        or "paragraph" not in candidate_cues
    )
    excluded_cues = ("header", "form") if use_form_cue else ("header",)
    largest_container = find_largest_container(
        block
        for block in candidates
        if block.cues.isdisjoint(excluded_cues)
        and (landmark is None or landmark in block.cues)
    )

    for block in blocks:
        cues, text = block.cues, block.text
        yield {
            "bias": 1,
            # Assume six characters per word to handle scripts without spaces. Saturates quickly.
            "log_words": 5 * math.tanh(math.log1p(len(text) / 6) / 5),
            "sentence": text[-1] in ".!?。",
            "link_share": block.link_share,
            "copyright": text.startswith(_COPYRIGHT_MARKERS) and landmark not in cues,
            "paragraph": "paragraph" in cues,
            "heading": "heading" in cues,
            "headline": "headline" in cues,
            "landmark": landmark in cues and "beside" not in cues,
            "beside_landmark": landmark is not None
            and cues.isdisjoint((landmark, "headline")),
            "beside_story": "beside" in cues,
            "largest_container": block.container is largest_container,
            "furniture": "furniture" in cues,
            "header": "header" in cues,
            "article_headline": "headline" in cues and landmark in cues,
            "form": use_form_cue and "form" in cues,
        }
