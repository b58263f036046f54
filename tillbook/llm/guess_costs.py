"""Estimate password strength by minimum-cost segmentation into patterns that attackers try.

A cost is the log10 of a number of guesses, so segment costs are additive. The approach follows
Wheeler, "Low-Budget Password Strength Estimation" (USENIX Security 2016).
"""

import re
import string
from collections.abc import Iterator, Mapping
from math import comb, inf, log10
from typing import NamedTuple

# Per-segment penalty: the attacker must also guess which of the five pattern types applies.
SEGMENT_COST = log10(5)

# Pattern length limits keep the search linear. Longer patterns span several segments.
MIN_PATTERN_LENGTH = 3
MAX_PATTERN_LENGTH = 24
MAX_REPEAT_UNIT_LENGTH = 12

# US keyboard rows, unshifted and shifted. Each is offset half a key to the right of the row above.
KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
KEYBOARD = {
    key: (row, 2 * column + row)
    for rows in (KEY_ROWS, SHIFTED_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
# Sequences such as 'abcd' are modeled as walks on a single-row keyboard.
ALPHABET = {
    letter: (0, 2 * (index % 26)) for index, letter in enumerate(string.ascii_letters)
}
ADJACENT_KEY_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}

# Map leetspeak characters to the letters they replace.
LEET_SUBSTITUTIONS = str.maketrans("@4310$57", "aaeiosst")
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

DAY = "(?:0[1-9]|[12][0-9]|3[01])"
MONTH = "(?:0[1-9]|1[0-2])"
YEAR = "(?:19|20)[0-9][0-9]"
# Each date format, with the number of date and separator combinations it allows.
DATE_FORMS = [(re.compile(YEAR), 200)] + [
    (re.compile(rf"{first}([-./]?){second}\1{third}"), 366 * num_years * 4)
    for year, num_years in ((YEAR, 200), ("[0-9][0-9]", 100))
    for first, second, third in (
        (year, MONTH, DAY),
        (DAY, MONTH, year),
        (MONTH, DAY, year),
    )
]


class Segment(NamedTuple):
    """A span of a password, with its matched pattern type and guess cost."""

    start: int
    end: int
    kind: str
    cost: float


def segmentation(password: str, word_ranks: Mapping[str, int]) -> list[Segment]:
    """Find the minimum-cost split into words, dates, repeats, keyboard walks and brute force."""
    min_costs = [0.0] + [inf] * len(password)
    backpointers: list[Segment | None] = [None] * (len(password) + 1)

    def update_best(segment: Segment) -> None:
        total = min_costs[segment.start] + segment.cost + SEGMENT_COST
        if total < min_costs[segment.end]:
            min_costs[segment.end], backpointers[segment.end] = total, segment

    # Per-character brute-force cost is independent of the span start, so tracking one span suffices.
    brute_start, brute_cost = 0, 0.0
    for start, matches in enumerate(match_patterns(password, word_ranks)):
        if min_costs[start] < min_costs[brute_start] + brute_cost:
            brute_start, brute_cost = start, 0.0
        brute_cost += character_cost(password[start])
        for segment in (*matches, Segment(brute_start, start + 1, "brute", brute_cost)):
            update_best(segment)

    segments, end = [], len(password)
    while end:
        segments.append(backpointers[end])
        end = backpointers[end].start
    return segments[::-1]


def total_cost(segments: list[Segment]) -> float:
    """Return the log10 of the number of guesses needed for the whole password."""
    return sum(segment.cost + SEGMENT_COST for segment in segments)


def character_cost(character: str) -> float:
    """Return the brute-force cost by character class: digit, single-case ASCII letter or other."""
    if character in string.digits:
        return 1.0
    return log10(26 if character in string.ascii_letters else 33)


def spelling_variants(password: str) -> list[str]:
    """Return the lowercased password, followed by its leetspeak-decoded form if that differs."""
    lowercased = password.translate(LOWER_CASE)
    return list(dict.fromkeys((lowercased, lowercased.translate(LEET_SUBSTITUTIONS))))


def candidate_words(password: str) -> Iterator[str]:
    """Yield every alphabetic substring ``segmentation`` may look up, possibly with duplicates."""
    for variant in spelling_variants(password):
        # Include all non-ASCII characters, since which are letters depends on the Unicode version.
        for run in re.findall(r"[a-z\x80-\U0010ffff]+", variant):
            for size in range(
                MIN_PATTERN_LENGTH, min(MAX_PATTERN_LENGTH, len(run)) + 1
            ):
                yield from (
                    run[start : start + size] for start in range(len(run) - size + 1)
                )


def match_patterns(
    password: str, word_ranks: Mapping[str, int]
) -> Iterator[list[Segment]]:
    """Yield the word, date, keyboard walk and repeat matches that start at each position."""
    variants = spelling_variants(password)
    for start, repeats in enumerate(_match_repeats(password, word_ranks)):
        matches = [*repeats, *_match_dates(password, start)]
        for variant in variants:
            matches += _words(password, variants[0], variant, start, word_ranks)
        for layout in (KEYBOARD, ALPHABET):
            matches += _match_walks(password, start, layout)
        yield matches


def _words(
    password: str,
    lowercased: str,
    variant: str,
    start: int,
    word_ranks: Mapping[str, int],
) -> Iterator[Segment]:
    for end in range(
        start + MIN_PATTERN_LENGTH, min(start + MAX_PATTERN_LENGTH, len(password)) + 1
    ):
        if rank := word_ranks.get(variant[start:end]):
            num_substitutions = sum(
                a != b for a, b in zip(lowercased[start:end], variant[start:end])
            )
            guesses = (
                rank * _count_case_variants(password[start:end]) * 2**num_substitutions
            )
            yield Segment(start, end, "word", log10(guesses))


def _count_case_variants(token: str) -> int:
    num_upper = sum(map(str.isupper, token))
    if not num_upper:
        return 1
    return (
        2
        if token.isupper() or token[0].isupper() and num_upper == 1
        else comb(len(token), num_upper)
    )


def _match_dates(password: str, start: int) -> Iterator[Segment]:
    if password[start] in string.digits:
        for pattern, guesses in DATE_FORMS:
            if match := pattern.match(password, start):
                yield Segment(start, match.end(), "date", log10(guesses))


def _match_walks(
    password: str, start: int, layout: Mapping[str, tuple[int, int]]
) -> Iterator[Segment]:
    """Yield keyboard walks, scored by starting key, length, and turn positions and directions."""
    direction, num_runs = None, 0
    for end in range(start + 2, min(start + MAX_PATTERN_LENGTH, len(password)) + 1):
        prev_pos = layout.get(password[end - 2])
        curr_pos = layout.get(password[end - 1])
        offset = (
            prev_pos
            and curr_pos
            and (curr_pos[0] - prev_pos[0], curr_pos[1] - prev_pos[1])
        )
        if offset not in ADJACENT_KEY_OFFSETS:
            return
        direction, num_runs, length = (
            offset,
            num_runs + (offset != direction),
            end - start,
        )
        if length >= MIN_PATTERN_LENGTH:
            num_paths = len(ADJACENT_KEY_OFFSETS) ** num_runs * comb(
                length - 2, num_runs - 1
            )
            guesses = (
                len(layout)
                // 2
                * length
                * num_paths
                * _count_case_variants(password[start:end])
            )
            yield Segment(start, end, "walk", log10(guesses))


def _match_repeats(
    password: str, word_ranks: Mapping[str, int]
) -> Iterator[list[Segment]]:
    """For each position, yield the longest match of every repeating unit that starts there."""
    unit_costs: dict[str, float] = {}
    # For each unit size, the offset up to which the password is known to repeat with that period.
    match_ends = dict.fromkeys(
        range(1, min(MAX_REPEAT_UNIT_LENGTH, len(password) // 2) + 1), 0
    )
    for start in range(len(password)):
        matches = []
        for size, end in match_ends.items():
            end = max(end, start + size)
            while end < len(password) and password[end] == password[end - size]:
                end += 1
            match_ends[size], repeat_count = end, (end - start) // size
            if repeat_count > 1:
                unit = password[start : start + size]
                if unit not in unit_costs:
                    unit_costs[unit] = (
                        total_cost(segmentation(unit, word_ranks)) - SEGMENT_COST
                    )
                cost = unit_costs[unit] + log10(repeat_count)
                matches.append(
                    Segment(start, start + repeat_count * size, "repeat", cost)
                )
        yield matches
