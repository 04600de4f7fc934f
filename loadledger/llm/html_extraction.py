"""Extract the main text of web pages by scoring their DOM elements.

Each paragraph is scored by length and comma count. The score propagates to its container at full weight and to higher
ancestors at decreasing weights. Container scores are then penalised by link density. The highest-scoring container is
selected, along with any siblings that appear to continue the same article.
"""

import pyarrow as pa
from pyspark.sql import DataFrame

from loadledger.llm.html_tree import HEADING_TAGS, Page, TextRun
from loadledger.llm.workers import with_computed_columns

_PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dt figcaption li p pre summary th".split()
)
# Tags that group paragraphs within an article. Scores propagate through them at full weight.
_GROUPING_TAGS = _PARAGRAPH_TAGS | frozenset(
    "dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
_NON_MENU_TAGS = _PARAGRAPH_TAGS | {"header", "td"}
_COMMAS = ",，、،"

_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 3, 1 / 6, 1 / 9)
_SHORT_PARAGRAPH_CHARS = 25
_CHARS_PER_POINT = 100
_NAMED_ARTICLE_FACTOR = 3
_SIBLING_SCORE_RATIO = 0.2
_PROSE_LINK_DENSITY = 0.5
_MENU_LINK_DENSITY = 0.7


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column containing the article extracted from each row's full ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles, hidden elements and user comments
    are removed; the article's own headings are kept. Character references are decoded, whitespace is collapsed, and
    blocks are joined with a single space in document order. Unclosed, misnested and truncated markup is tolerated.

    Null or empty pages, and pages with no article, produce an empty string. Rows are processed independently, so
    duplicates get identical text and empty input produces empty output. Ties between containers go to the first.
    An existing ``text`` column is overwritten; other columns are preserved.
    """

    def extract_batch(html_batch: pa.Array) -> dict:
        return {"text": [main_text(html) for html in html_batch.to_pylist()]}

    return with_computed_columns(pages, "html", extract_batch, "text STRING")


def main_text(html: str) -> str:
    """Extract the article text from a single page. See ``extract_main_text`` for the rules."""
    page = Page(html)
    runs = _filter_boilerplate(page, set()) or _filter_boilerplate(
        page, _article_wrappers(page)
    )
    if not runs:
        return ""
    content_mask = _ElementScores(page, runs).kept()
    return " ".join(run.text for run in runs if content_mask[run.element])


def _filter_boilerplate(page: Page, exempt_indices: set[int]) -> list[TextRun]:
    """Return the non-boilerplate text runs. Headers are dropped, except for headings in an article's own header."""
    # (dropped, in_article, in_header) flags for each element.
    states = [(False, False, False)]
    for idx, element in enumerate(page.elements[1:], 1):
        dropped, in_article, in_header = states[element.parent]
        kind = "" if idx in exempt_indices else element.kind
        dropped = (
            dropped or kind == "furniture" or (kind == "header" and not in_article)
        )
        states.append(
            (dropped, in_article or kind == "article", in_header or kind == "header")
        )
    return [
        run
        for run in page.runs
        if not states[run.element][0]
        and (
            not states[run.element][2] or page.elements[run.element].tag in HEADING_TAGS
        )
    ]


def _article_wrappers(page: Page) -> set[int]:
    """Return the indices of the first article element and its ancestors.

    These can be mistaken for boilerplate: some pages are wrapped in a form, or in a layout named after its sidebar.
    """
    article_indices = (
        idx for idx, element in enumerate(page.elements) if element.kind == "article"
    )
    return set(_self_and_ancestors(page, next(article_indices, 0)))


def _self_and_ancestors(page: Page, idx: int) -> list[int]:
    """Return the indices of an element and its ancestors, innermost first."""
    path = []
    while idx >= 0:
        path.append(idx)
        idx = page.elements[idx].parent
    return path


class _ElementScores:
    """Content scores for the elements of a page."""

    def __init__(self, page: Page, runs: list[TextRun]) -> None:
        self._page, n_elements = page, len(page.elements)
        self._chars = [0] * n_elements
        self._link_chars = [0] * n_elements
        self._runs = [0] * n_elements
        for run in runs:
            self._add(run.element, len(run.text), run.link_chars, 1)
        for idx in range(n_elements - 1, 0, -1):
            self._add(
                page.elements[idx].parent,
                self._chars[idx],
                self._link_chars[idx],
                self._runs[idx],
            )

        containers = [0] * n_elements
        for idx in range(1, n_elements):
            containers[idx] = (
                containers[page.elements[idx].parent] if self._is_prose(idx) else idx
            )
        raw_scores = [0.0] * n_elements
        for run in runs:
            run_score, idx = _score_text_run(run), run.element
            for weight in _ANCESTOR_WEIGHTS:
                raw_scores[containers[idx]] += weight * run_score
                if (idx := page.elements[containers[idx]].parent) < 0:
                    break
        self._scores = [
            raw_scores[idx]
            * (1 - self._link_density(idx))
            * (_NAMED_ARTICLE_FACTOR if self._is_named(idx) else 1)
            for idx in range(n_elements)
        ]

    def kept(self) -> list[bool]:
        """Return a mask indicating whether each element's direct text is part of the article."""
        elements = self._page.elements
        best_idx = max(range(len(elements)), key=self._scores.__getitem__)
        best_idx = next(
            (
                idx
                for idx in _self_and_ancestors(self._page, best_idx)
                if elements[idx].tag == "article"
            ),
            best_idx,
        )
        best_score = self._scores[best_idx]
        is_article = self._is_named(best_idx)
        # Move up through wrappers that add no text, so that the outermost wrapper's siblings are considered.
        while (
            best_idx and self._runs[elements[best_idx].parent] == self._runs[best_idx]
        ):
            best_idx = elements[best_idx].parent
        content_mask = []
        for idx, element in enumerate(elements):
            is_sibling = element.parent == elements[best_idx].parent
            is_selected = idx == best_idx or (
                is_sibling and self._continues(idx, best_idx, best_score, is_article)
            )
            content_mask.append(
                (is_selected or (idx > 0 and content_mask[element.parent]))
                and not self._is_menu(idx)
            )
        return content_mask

    def _continues(
        self, sibling_idx: int, best_idx: int, best_score: float, is_article: bool
    ) -> bool:
        sibling = self._page.elements[sibling_idx]
        best = self._page.elements[best_idx]
        if self._link_density(sibling_idx) > _PROSE_LINK_DENSITY:
            return False
        is_similar = (sibling.tag, sibling.names) == (best.tag, best.names)
        meets_threshold = self._scores[sibling_idx] >= _SIBLING_SCORE_RATIO * best_score
        if best.tag in ("article", "main"):
            return (is_similar and meets_threshold) or sibling.tag == "h1"
        if (
            sibling.tag in _GROUPING_TAGS
            or sibling.kind
            or (is_similar and (sibling.names or sibling.tag == "section"))
        ):
            return True
        return meets_threshold and not is_article

    def _add(self, idx: int, chars: int, link_chars: int, n_runs: int) -> None:
        self._chars[idx] += chars
        self._link_chars[idx] += link_chars
        self._runs[idx] += n_runs

    def _link_density(self, idx: int) -> float:
        return self._link_chars[idx] / max(self._chars[idx], 1)

    def _is_named(self, idx: int) -> bool:
        return self._page.elements[idx].kind == "article"

    def _is_prose(self, idx: int) -> bool:
        """Return whether an element has a paragraph or grouping tag, or is a non-article with at most one text run."""
        return self._page.elements[idx].tag in _GROUPING_TAGS or (
            self._runs[idx] <= 1 and not self._is_named(idx)
        )

    def _is_menu(self, idx: int) -> bool:
        return (
            self._link_density(idx) > _MENU_LINK_DENSITY
            and self._page.elements[idx].tag not in _NON_MENU_TAGS
        )


def _score_text_run(run: TextRun) -> float:
    length = len(run.text)
    n_commas = sum(map(run.text.count, _COMMAS))
    score = (
        min(1, length / _SHORT_PARAGRAPH_CHARS) + length / _CHARS_PER_POINT + n_commas
    )
    return score * (1 - run.link_chars / length)
