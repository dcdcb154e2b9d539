"""Locate a page's main content by text density and compute per-block features relative to it.

Markup only down-weights text. Ancestors of the main content, such as a form or ``sidebar-right``, are not penalized.
"""

from __future__ import annotations

from typing import NamedTuple

from almanac.llm.html_blocks import HEADING_TAGS, Page, Role

PARAGRAPH_TAGS = frozenset(("p", "blockquote", "pre"))
# Elements that hold only a fragment of the main content, never all of it.
TEXT_TAGS = PARAGRAPH_TAGS | frozenset("dd dl li ol ul".split())
BOILERPLATE_ROLES = frozenset((Role.NAMED_SIDE, Role.FORM, Role.ARTICLE))
SENTENCE_ENDS = tuple('.!?…。"”»')

# Fraction of a container's text score that propagates to its parent.
PARENT_SCORE_RATIO = 0.75
# Score multipliers for articles and for the container of the first paragraph after a title, and its minimum length.
ARTICLE_FACTOR = 1.5
OPENING_FACTOR = 2
OPENING_LENGTH = 80
# Score multipliers for suspected boilerplate, and for suspected boilerplate that contains the page title.
SIDE_SHARE, TITLED_SIDE_SHARE = 0.1, 0.8
# Minimum non-link text length for main content without a heading to override its ancestors' boilerplate roles.
MIN_ARTICLE_LENGTH = 400


class BlockFeatures(NamedTuple):
    """A block's classifier features, or their weights. ``links`` is 1 above 50% link text and 2 above 90%."""

    constant: float
    in_story: float
    is_title: float
    doublings: float
    ends_sentence: float
    is_paragraph: float
    is_heading: float
    links: float
    in_landmark: float
    in_form: float
    in_named_side: float
    in_hinted_side: float
    in_other_article: float

    @property
    def side_marks(self) -> tuple[float, ...]:
        return self.in_landmark, self.in_form, self.in_named_side, self.in_other_article


class PageOutline:
    """Structural analysis of a page. ``story`` is the index of the element most likely to hold the main content."""

    def __init__(self, page: Page):
        self._elements = page.elements
        self._blocks = page.blocks
        self._names = [page.elements[block.element].name for block in page.blocks]
        self._prose = [
            len(block.text) * (1 - block.link_share) for block in page.blocks
        ]
        self._in_landmark = self._find_landmarks()
        self._free = [
            i
            for i, block in enumerate(page.blocks)
            if not self._in_landmark[block.element]
        ]
        self._headings = [i for i in self._free if self._names[i] in HEADING_TAGS]
        top_heading_tag = min((self._names[i] for i in self._headings), default=None)
        self._titles = [i for i in self._headings if self._names[i] == top_heading_tag]
        self.story = self._widened(self._densest())

    def features(self) -> list[BlockFeatures]:
        elements = self._elements
        content_path = self._around([self.story])
        in_content = [self.story == 0]
        for index, element in enumerate(elements[1:], start=1):
            in_content.append(index == self.story or in_content[element.parent])
        content_blocks = [i for i in self._free if in_content[self._blocks[i].element]]
        is_plain = elements[self.story].role != Role.ARTICLE and set(
            content_blocks
        ).isdisjoint(self._headings)
        exempt = (
            ()
            if is_plain
            and sum(self._prose[i] for i in content_blocks) < MIN_ARTICLE_LENGTH
            else content_path
        )

        roles: list[frozenset[Role]] = [frozenset()]
        for index, element in enumerate(elements[1:], start=1):
            inherited = roles[element.parent]
            is_body = element.role == Role.ARTICLE and element.name != "article"
            roles.append(
                inherited | {element.role}
                if element.role and not is_body and index not in exempt
                else inherited
            )
        candidates = [
            i
            for i in self._free
            if BOILERPLATE_ROLES.isdisjoint(roles[self._blocks[i].element])
        ]
        lead = set(
            self._lead(
                sorted(set(content_blocks).intersection(candidates)), set(candidates)
            )
        ).intersection(candidates)

        return [
            BlockFeatures(
                constant=1,
                in_story=in_content[block.element] or i in lead,
                is_title=tag in HEADING_TAGS and i in lead,
                doublings=min((len(block.text) // 8).bit_length(), 6),
                ends_sentence=block.text.endswith(SENTENCE_ENDS),
                is_paragraph=tag in PARAGRAPH_TAGS,
                is_heading=tag in HEADING_TAGS,
                links=(block.link_share > 0.5) + (block.link_share > 0.9),
                in_landmark=self._in_landmark[block.element],
                in_form=Role.FORM in roles[block.element],
                in_named_side=Role.NAMED_SIDE in roles[block.element],
                in_hinted_side=Role.HINTED in roles[block.element],
                in_other_article=Role.ARTICLE in roles[block.element],
            )
            for i, (block, tag) in enumerate(zip(self._blocks, self._names))
        ]

    def _around(self, element_indices: list[int]) -> set[int]:
        """Return the given elements and all their ancestors."""
        visited: set[int] = set()
        for index in element_indices:
            while index not in visited:
                visited.add(index)
                index = self._elements[index].parent
        return visited

    def _holders(self, block_indices: list[int]) -> set[int]:
        return self._around([self._blocks[i].element for i in block_indices])

    def _find_landmarks(self) -> list[bool]:
        """Flag elements inside navigation, asides, footers and the site header.

        A landmark that wraps the main element is ignored, since its tag was probably left unclosed.
        """
        main_ancestors = self._around(
            [
                index
                for index, elem in enumerate(self._elements)
                if elem.role == Role.MAIN
            ]
        )
        heading_ancestors = self._holders(
            [i for i, tag in enumerate(self._names) if tag in HEADING_TAGS]
        )
        in_landmark, content_roles = [False], [Role.NONE]
        for index, element in enumerate(self._elements[1:], start=1):
            inherited = content_roles[element.parent]
            is_content_header = inherited == Role.ARTICLE or (
                inherited and index in heading_ancestors
            )
            is_landmark = element.role == Role.SIDE or (
                element.role == Role.HEADER and not is_content_header
            )
            in_landmark.append(
                in_landmark[element.parent]
                or (is_landmark and index not in main_ancestors)
            )
            content_roles.append(
                max(inherited, element.role)
                if element.role <= Role.ARTICLE
                else inherited
            )
        return in_landmark

    def _trust(self) -> list[float]:
        """Return each element's text weight. If some article has a title, untitled ones are likely comments."""
        articles = {
            i
            for i, elem in enumerate(self._elements)
            if (elem.name, elem.role) == ("article", Role.ARTICLE)
        }
        titled = self._holders(self._titles)
        titled_articles = articles & titled
        wrappers = self._holders(self._titles[:1]) | self._around(
            list(titled_articles if self._titles else articles)
        )
        weights = [1.0]
        for index, element in enumerate(self._elements[1:], start=1):
            factor = 1.0
            if element.role in (Role.NAMED_SIDE, Role.FORM):
                factor = TITLED_SIDE_SHARE if index in wrappers else SIDE_SHARE
            elif element.role == Role.ARTICLE:
                factor = (
                    SIDE_SHARE
                    if titled_articles and index in articles and index not in titled
                    else ARTICLE_FACTOR
                )
            weights.append(weights[element.parent] * factor)
        return weights

    def _densest(self) -> int:
        """Return the element with the most weighted non-link text in itself and its direct children."""
        elements = self._elements
        weights = self._trust()
        titles = set(self._titles)
        scores = [0.0] * len(elements)
        opening_containers = set()
        after_title = False
        for i in self._free:
            tag = self._names[i]
            index = self._blocks[i].element
            text_score = self._prose[i] * weights[index]
            container = (
                elements[index].parent
                if tag in PARAGRAPH_TAGS or tag in HEADING_TAGS
                else index
            )
            if (
                after_title
                and tag in PARAGRAPH_TAGS
                and self._prose[i] >= OPENING_LENGTH
            ):
                opening_containers.add(container)
                after_title = False
            after_title |= i in titles
            scores[container] += text_score * (
                OPENING_FACTOR if container in opening_containers else 1
            )
            if elements[container].role != Role.ARTICLE:
                scores[elements[container].parent] += PARENT_SCORE_RATIO * text_score
        for index in self._holders(self._titles):
            scores[index] += (
                OPENING_FACTOR
                * OPENING_LENGTH
                * weights[index]
                * (elements[index].role == Role.ARTICLE)
            )
        return scores.index(max(scores))

    def _widened(self, candidate: int) -> int:
        """Expand the candidate to its enclosing article or, if it is only a fragment, to its container."""
        elements = self._elements
        index = candidate
        article_body = 0
        while index and elements[index].name != "article":
            article_body = article_body or index * (
                elements[index].role == Role.ARTICLE
            )
            index = elements[index].parent
        if index or article_body:
            return index or article_body
        titled = self._holders(self._titles[:1])
        while elements[candidate].name in TEXT_TAGS or (
            elements[candidate].name == "section" and candidate not in titled
        ):
            candidate = elements[candidate].parent
        is_repeated = (
            elements[candidate].attributes and elements.count(elements[candidate]) > 1
        )
        return (
            elements[candidate].parent
            if is_repeated and candidate not in titled
            else candidate
        )

    def _lead(self, content_blocks: list[int], candidates: set[int]) -> range:
        """Return the blocks from the title, which may precede the content element, up to the first body text."""
        body = [
            i
            for i in content_blocks
            if self._names[i] not in HEADING_TAGS and self._prose[i]
        ]
        if not body:
            return range(0)
        body_start = next(
            (i for i in body if self._prose[i] >= OPENING_LENGTH), body[0]
        )
        if headings := [
            i
            for i in content_blocks
            if i < body_start and self._names[i] in HEADING_TAGS
        ]:
            if (
                self._names[headings[0]] == self._names[self._titles[0]]
                or self._elements[self.story].name == "article"
            ):
                return range(headings[0], body_start)
        prior_titles = [
            i for i in self._titles if i < content_blocks[0] and i in candidates
        ]
        # Two link-only blocks before the content mark a heading as the site name; one if the content has its own.
        if (
            prior_titles
            and sum(
                not self._prose[i] for i in range(prior_titles[-1], content_blocks[0])
            )
            + bool(headings)
            < 2
        ):
            return range(prior_titles[-1], body_start)
        return range(min(headings, default=body_start), body_start)
