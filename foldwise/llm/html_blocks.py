"""Parse a web page into a flat list of text blocks, each annotated with its markup context."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

OUTSIDE, MAIN, ARTICLE = range(3)
NO_SUSPECT_CONTAINER = (0, "")

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>=]++|=)*+)>?
    | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TITLE = re.compile(r"<title\b[^<>]*+>([^<]*+)", re.IGNORECASE)
_NAME_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""",
    re.IGNORECASE,
)
_HIDDEN_ATTRIBUTE = re.compile(
    r"""\shidden(?=\s*(?:=|/?$|\s[\w-]+=))|display\s*:\s*none|aria-hidden=["']?true""",
    re.IGNORECASE,
)
_NAME_PART = re.compile(r"\b(?:has|with|no|tag|category)-[\w-]+|[A-Z]?[a-z]+|[A-Z]+")
# Thai, Lao, Japanese and Chinese are written without spaces, so count every two characters as a word.
_UNSPACED_WORD = re.compile(r"[\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff]{2}")

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br button cite code data del dfn em font i img input ins kbd mark q s samp select small span "
    "strike strong sub sup svg time tt u var wbr".split()
)
_NON_TEXT_TAGS = frozenset("audio button canvas object select svg video".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li p td th".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = frozenset("blockquote p pre".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Tokens in class names, ids and roles that identify boilerplate or article content.
_ADVERT_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_NAMES = _ADVERT_NAMES | frozenset(
    "alert banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright footer gdpr masthead modal navbar navigation newsletter notice pagination popup recommended "
    "related replies reply respond share sharing signup social subscribe toolbar topbar trending".split()
)
# These can indicate boilerplate too, but sites also use them on elements that wrap the whole page.
_SUSPECT_NAMES = frozenset("form menu nav sidebar widget".split())
_ARTICLE_NAMES = frozenset("article entry post story".split())
_MAIN_NAMES = frozenset("content main".split())


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element that stores only its parent and is compared by identity."""

    parent: "Element | None"


class Context(NamedTuple):
    """The markup context that text inherits from its enclosing elements.

    `furniture` flags definite boilerplate. `doubt` holds the number of enclosing suspect containers (possible
    boilerplate) and the name of the innermost one.
    """

    element: Element
    tag: str = ""
    block_tag: str = ""
    region: int = OUTSIDE
    in_article_tag: bool = False
    furniture: bool = False
    doubt: tuple[int, str] = NO_SUSPECT_CONTAINER
    link: bool = False
    hidden: bool = False

    def entered(self, tag: str, attributes: str) -> "Context":
        """Return the context inside a child element."""
        hidden = (
            self.hidden
            or tag in _NON_TEXT_TAGS
            or bool(attributes and _HIDDEN_ATTRIBUTE.search(attributes))
        )
        names = {tag}
        if attributes and tag not in ("html", "body"):
            names.update(
                part.lower()
                for value in _NAME_ATTRIBUTE.findall(attributes)
                for part in _NAME_PART.findall(value)
            )
        if tag in _INLINE_TAGS:
            return self._replace(
                tag=tag,
                link=self.link or tag == "a",
                hidden=hidden or bool(names & _ADVERT_NAMES),
            )

        region = max(
            self.region,
            (
                ARTICLE
                if names & _ARTICLE_NAMES
                else MAIN if names & _MAIN_NAMES else OUTSIDE
            ),
        )
        is_boilerplate, suspect_container = (
            (False, NO_SUSPECT_CONTAINER)
            if tag == "main"
            else self._marks(tag, names, region)
        )
        in_article_tag = self.in_article_tag or tag == "article"
        return Context(
            Element(self.element),
            tag,
            tag,
            region,
            in_article_tag,
            is_boilerplate,
            suspect_container,
            self.link,
            hidden,
        )

    def _marks(
        self, tag: str, names: set[str], region: int
    ) -> tuple[bool, tuple[int, str]]:
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or bool(names & _BOILERPLATE_NAMES)
            or ("header" in names and region != ARTICLE)
        )
        suspect_names = names & _SUSPECT_NAMES
        # A nested article, or one with a boilerplate name, is usually a comment or teaser but may be the main article.
        if tag == "article" and (is_boilerplate or self.in_article_tag):
            is_boilerplate, suspect_names = False, {tag}
        return self.furniture or is_boilerplate, (
            (self.doubt[0] + 1, min(suspect_names)) if suspect_names else self.doubt
        )


class Block(NamedTuple):
    text: str
    n_words: int
    link_density: float
    context: Context

    @property
    def unlinked_words(self) -> float:
        return self.n_words * (1 - self.link_density)

    @property
    def is_heading(self) -> bool:
        return self.context.block_tag in _HEADING_TAGS

    @property
    def is_prose(self) -> bool:
        return self.context.block_tag in _PROSE_TAGS


def page_title(html: str) -> str:
    """Return the first `title` element's text, normalized like block text, or an empty string if there is none."""
    match = _TITLE.search(html)
    return " ".join(unescape(match[1]).split()) if match else ""


def split_blocks(html: str) -> list[Block]:
    """Split the visible text at block-level tags, decoding HTML entities and collapsing whitespace.

    Tolerates unclosed, misnested and stray tags, and runs in time linear in the page length.
    """
    blocks, text_parts, link_parts = [], [], []
    stack, open_tag_counts, position = [Context(Element(None))], Counter(), 0

    def collect_text(stop: int) -> None:
        if stop > position and not stack[-1].hidden:
            text_parts.append(unescape(html[position:stop]))
            if stack[-1].link:
                link_parts.append(text_parts[-1])

    def flush_block() -> None:
        if text := " ".join("".join(text_parts).split()):
            n_words = _count_words(text)
            blocks.append(
                Block(
                    text,
                    n_words,
                    min(_count_words(" ".join(link_parts)) / n_words, 1.0),
                    stack[-1],
                )
            )
        text_parts.clear()
        link_parts.clear()

    def close_tag(tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = stack.pop().tag
            open_tag_counts[closed_tag] -= 1

    for markup in _MARKUP.finditer(html):
        collect_text(markup.start())
        position = markup.end()
        _, is_end, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            text_parts.append(" ")
        elif text_parts and tag not in _INLINE_TAGS and not stack[-1].hidden:
            flush_block()
        if open_tag_counts[tag] and (
            is_end
            or (
                tag in _IMPLICITLY_CLOSED_TAGS
                and tag in (stack[-1].tag, stack[-1].block_tag)
            )
        ):
            close_tag(tag)
        if (
            not is_end
            and tag not in _VOID_TAGS
            and not (tag in _NON_TEXT_TAGS and attributes.endswith("/"))
        ):
            stack.append(stack[-1].entered(tag, attributes))
            open_tag_counts[tag] += 1
    collect_text(len(html))
    flush_block()
    return blocks


def _count_words(text: str) -> int:
    return len(text.split()) + (
        0 if text.isascii() else len(_UNSPACED_WORD.findall(text))
    )
