"""Candidate PII span detection, with three labeling functions that vote on each span.

A vote is 1 for PII, -1 for not PII, and 0 to abstain. The regex labeler validates the span's
format, the gazetteer labeler looks up its parts in word lists, and the context labeler checks the
preceding words. Every pattern runs in time linear in the text length.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import regex

from chargebook.llm import gazetteers as lists

LABELERS = ("regex", "gazetteer", "context")

# Extra gazetteer words by PII kind. Each list must be lowercase and sorted in ascending order.
WordLists = Mapping[str, Sequence[str]]

_CONTEXT_CHARACTERS = 40
_CONTEXT_WORDS = 3
_WORD_PATTERN = regex.compile(r"\p{L}+")
_NON_DIGIT_PATTERN = regex.compile(r"[^0-9]+")
_SYMBOL_PATTERN = regex.compile(r"[0-9@=:(\[]")


class Candidate(NamedTuple):
    """A candidate span (code point offsets, end exclusive) with its lowercase context words."""

    kind: str
    start: int
    end: int
    value: str
    before: list[str]
    after: list[str]
    votes: tuple[int, int, int]
    is_base: bool


@dataclass(frozen=True)
class _Rule:
    """A candidate pattern for one PII kind, with its regex and gazetteer labeling functions."""

    kind: str
    pattern: regex.Pattern
    form: Callable[[str], int]
    listed: Callable[[str], int]


def _binary_vote(condition: object) -> int:
    return 1 if condition else -1


def _vote(in_favour: object = False, against: object = False) -> int:
    return -1 if against else int(bool(in_favour))


def _extract_digits(value: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", value)


def _words(value: str) -> list[str]:
    return _WORD_PATTERN.findall(value.lower())


def _contains_any(sorted_words: Sequence[str], words: list[str]) -> bool:
    return any(
        bisect_left(sorted_words, word) < bisect_right(sorted_words, word)
        for word in words
    )


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    """Return whether the value has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)[::-1]
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (
        13 <= len(digits) <= 19
        and (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0
    )


def _account_regex_vote(value: str) -> int:
    """Vote on the IBAN checksum. Abstain on other long numbers, which may be mistyped cards."""
    if value[0].isdigit():
        return 0
    iban = value.replace(" ", "")
    return _binary_vote(
        int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    )


def _account_gazetteer_vote(value: str) -> int:
    is_formatted_card = value.startswith(lists.CARD_ISSUERS) and not value.isdigit()
    return _vote(is_formatted_card or value.lower().startswith(lists.BANK_COUNTRIES))


def _email_gazetteer_vote(value: str) -> int:
    words = _words(value) or [""]
    return _vote(
        words[-1] in lists.TOP_LEVEL_DOMAINS, against=words[0] in lists.ROLE_MAILBOXES
    )


def _name_gazetteer_vote(value: str) -> int:
    words = _words(value)
    is_known = lists.GIVEN_NAMES.intersection(words[:-1]) or words[-1] in lists.SURNAMES
    return _vote(is_known, against=lists.NON_PERSON_WORDS.intersection(words))


def _secret_gazetteer_vote(value: str) -> int:
    lower = value.lower()
    return _vote(
        lower.startswith(lists.KEY_PREFIXES), against=lower in lists.PLACEHOLDERS
    )


# Base rules: a match with a valid format is always PII, regardless of the other votes.
# (*SKIP) avoids retrying at each later character of a run that cannot start a match.
_BASE_RULES = (
    _Rule(
        "email",
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        lambda value: 1,
        _email_gazetteer_vote,
    ),
    _Rule(
        "ip",
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        lambda value: _binary_vote(_is_ip(value)),
        lambda value: _vote(against=value.startswith(lists.LOCAL_NETWORKS)),
    ),
    _Rule(
        "card",
        regex.compile(r"[0-9](?:[ -]?[0-9]++)++"),
        lambda value: _binary_vote(_is_card(value)),
        lambda value: _binary_vote(
            value.startswith(lists.CARD_ISSUERS) and len(value) >= 13
        ),
    ),
    _Rule(
        "phone",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: _binary_vote(9 <= len(_extract_digits(value)) <= 15),
        lambda value: _vote(value.startswith(lists.CALLING_CODES)),
    ),
)

# Additional rules for spans that contain or follow a digit or symbol in _SYMBOL_PATTERN.
_SYMBOL_RULES = (
    _Rule(
        "account",
        regex.compile(
            r"\b(?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?"
            r"|[0-9]{4}(?:[ -]?[0-9]{4}){2,3})\b"
        ),
        _account_regex_vote,
        _account_gazetteer_vote,
    ),
    _Rule(
        "address",
        regex.compile(
            r"(?<!\S)[0-9]{1,5},? (?:(?:rue|avenue|calle) )?(?:\p{Lu}\p{Ll}++ ?){1,3}\b(?<! )"
        ),
        lambda value: 0,
        lambda value: _vote(lists.STREET_WORDS.intersection(_words(value))),
    ),
    _Rule(
        "contact",
        regex.compile(
            r"(?<![\w.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}\b"
        ),
        lambda value: _vote(value.startswith("(") or value.count("-") == 2),
        lambda value: _vote(
            against=_extract_digits(value).startswith(lists.TOLL_FREE_CODES)
        ),
    ),
    _Rule(
        "contact",
        regex.compile(
            r"(?<![\w.+-])[\w.+-]++ ?[(\[]at[)\]] ?[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]++)++"
        ),
        lambda value: 1,
        _email_gazetteer_vote,
    ),
    _Rule(
        "secret",
        regex.compile(
            r"""\b(?:AKIA|ghp_|sk_live_|xoxb-)[\w-]{16,}+|(?<=\w ?= ?["']?|\w: ["']?)[\w+/-]{8,}+"""
        ),
        lambda value: _vote(
            against=value.isdigit() or value.isalpha() and not value.isupper()
        ),
        _secret_gazetteer_vote,
    ),
    _Rule(
        "ssn",
        regex.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        lambda value: _binary_vote(not regex.match(r"000|666|9|...-00|.*0000$", value)),
        lambda value: 0,
    ),
)

_TITLE = r"(?:Dear|Dr|Frau|Herr|Madame|Monsieur|Mr|Mrs|Ms|Prof|Señor|Señora)"
_NAME_RULE = _Rule(
    "name",
    regex.compile(
        rf"\p{{Lu}}(?<!\w.)\p{{Ll}}++(?<!\b{_TITLE})"
        rf"(?:(?: \p{{Lu}}\p{{Ll}}++){{1,2}}|(?<=\b{_TITLE}\.? \p{{L}}+))\b"
    ),
    lambda value: _vote(against=len(set(value.split())) < len(value.split())),
    _name_gazetteer_vote,
)

BASE_KINDS = tuple(rule.kind for rule in _BASE_RULES)
KINDS = tuple(
    dict.fromkeys(rule.kind for rule in (*_BASE_RULES, *_SYMBOL_RULES, _NAME_RULE))
)


def candidates(text: str, word_lists: WordLists | None = None) -> Iterator[Candidate]:
    """Yield each rule's leftmost non-overlapping matches with their labeler votes."""
    rules = (
        (*_BASE_RULES, *_SYMBOL_RULES, _NAME_RULE)
        if _SYMBOL_PATTERN.search(text)
        else (_NAME_RULE,)
    )
    for rule in rules:
        extra_words = (word_lists or {}).get(rule.kind)
        for match in rule.pattern.finditer(text):
            (start, end), value = match.span(), match[0]
            before = _words(text[max(0, start - _CONTEXT_CHARACTERS) : start])[
                -_CONTEXT_WORDS:
            ]
            after = _words(text[end : end + _CONTEXT_CHARACTERS])[:_CONTEXT_WORDS]
            context_vote = _vote(
                lists.CUES[rule.kind].intersection(before),
                against=lists.NON_PII_CUES.intersection(before),
            )
            gazetteer_vote = rule.listed(value) or _vote(
                extra_words and _contains_any(extra_words, _words(value))
            )
            votes = rule.form(value), gazetteer_vote, context_vote
            is_base = rule.kind in BASE_KINDS and votes[0] == 1
            yield Candidate(rule.kind, start, end, value, before, after, votes, is_base)
