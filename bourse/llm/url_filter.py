"""Judging URLs by rules and wildcard patterns, all simulated at once by one bit-parallel automaton.

The patterns are laid end to end in the bits of a few 64-bit words, one bit for each of their characters. For every
character of a URL, one shift and one mask advance all patterns together; ``*`` (anything but a slash) and ``**``
(anything) keep their bit set. Many URLs are advanced together as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# For URLs that no rule fits: paths that lead to downloads, trackers, sessions and generated listings are blocked.
PATTERNS = (
    "**/ads/**", "**/adserver/**", "**/banner*/**", "**/tracking/**", "**/cgi-bin/**", "**/wp-admin/**", "**/login*",
    "**/signup*", "**/cart/**", "**/checkout/**", "**.exe", "**.zip", "**.apk", "**.iso", "**.dmg", "**.mp4", "**.mp3",
    "ads.*/**", "*.ads.*/**", "tracker.*/**", "*.doubleclick.*/**",
)


class Automaton(NamedTuple):
    """Shift-And masks, each of as many 64-bit words as the patterns need."""

    accepts: np.ndarray  # for each byte, the bits of pattern characters that it matches
    loops: np.ndarray  # for each byte, the bits that stay set on it
    first: np.ndarray  # where patterns begin
    last: np.ndarray  # (pattern, word): the bits at which each pattern is complete


def compile_patterns(patterns: Iterable[str]) -> Automaton:
    """Masks for patterns of literal characters, ``*`` for any run without a slash and ``**`` for any run.

    Each pattern has a bit for its beginning and one for each literal; a wildcard is a loop on the bit before it.
    """
    states: list[tuple[int, set[int]]] = []  # the byte that leads to the state (-1: the beginning), its loops
    ends = []
    any_byte = set(range(256))
    for pattern in patterns:
        states.append((-1, set()))
        for part in _parts(pattern.encode()):
            if part == b"**":
                states[-1][1].update(any_byte)
            elif part == b"*":
                states[-1][1].update(any_byte - {ord("/")})
            else:
                states.append((part[0], set()))
        ends.append(len(states) - 1)
    size = -(-len(states) // 64)
    accepts, loops = np.zeros((256, size), np.uint64), np.zeros((256, size), np.uint64)
    first, last = np.zeros(size, np.uint64), np.zeros((len(ends), size), np.uint64)
    for i, (byte, loop) in enumerate(states):
        word, bit = i // 64, np.uint64(1) << np.uint64(i % 64)
        if byte < 0:
            first[word] |= bit
        else:
            accepts[byte, word] |= bit
        loops[list(loop), word] |= bit
    for k, i in enumerate(ends):
        last[k, i // 64] |= np.uint64(1) << np.uint64(i % 64)
    return Automaton(accepts, loops, first, last)


def _parts(pattern: bytes) -> Iterator[bytes]:
    i = 0
    while i < len(pattern):
        n = 2 if pattern[i : i + 2] == b"**" else 1
        yield pattern[i : i + n]
        i += n


def match_patterns(automaton: Automaton, urls: list[bytes]) -> np.ndarray:
    """(url, pattern): whether the whole URL matches the pattern."""
    order = np.argsort([-len(u) for u in urls], kind="stable")
    length = np.array([len(urls[i]) for i in order], np.int64)
    data = np.frombuffer(b"".join(urls[i] for i in order) + b"\0", np.uint8)
    begin = np.cumsum(length) - length
    state = np.tile(automaton.first, (len(urls), 1))
    one, top = np.uint64(1), np.uint64(63)
    active = len(urls)
    for at in range(int(length.max(initial=0))):
        active = np.searchsorted(-length[:active], -at, "left")  # the longer URLs come first
        byte, now = data[begin[:active] + at], state[:active]
        moved = now << one
        moved[:, 1:] |= now[:, :-1] >> top
        state[:active] = moved & automaton.accepts[byte] | now & automaton.loops[byte]
    matched = np.empty((len(urls), len(automaton.last)), bool)
    matched[order] = (state[:, None, :] & automaton.last).any(2)
    return matched


def rule_patterns(rules: Iterable[str]) -> list[str]:
    """Two patterns for each rule ``host/path``: the host itself and its subdomains."""
    return [pattern for rule in rules for pattern in (f"{rule}**", f"*.{rule}**")]


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, patterns: Iterable[str] | None = None) -> DataFrame:
    """Per row of ``pages`` (page_id, url): host, path, the rule that fits and a verdict.

    The host is what follows the first ``://`` up to a slash, question mark, hash or the end, A-Z lower-cased; the path
    goes on to a question mark, hash or the end. Both are empty for a null URL or one without ``://``. The longest rule
    that fits the host (or a domain above it) and the path's beginning decides; without one, the URL is blocked if it
    matches a wildcard pattern and else allowed. Repeated rows stay repeated; other columns are ignored.
    """
    rules = RULES if rules is None else rules
    ordered = sorted(rules, key=lambda r: (-len(r), r))
    patterns = list(PATTERNS if patterns is None else patterns)
    automaton = compile_patterns([*rule_patterns(ordered), *patterns])
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

    def judge(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            urls = [(h + p).encode() for h, p in zip(frame["host"], frame["path"])]
            matched = match_patterns(automaton, urls)
            fits = matched[:, : 2 * len(ordered)].reshape(len(urls), len(ordered), 2).any(2)
            blocked = matched[:, 2 * len(ordered) :].any(1)
            best = np.where(fits.any(1), fits.argmax(1), -1) if ordered else np.full(len(urls), -1)
            frame["rule"] = [ordered[i] if i >= 0 else None for i in best]
            frame["verdict"] = [rules[ordered[i]] if i >= 0 else "block" if b else "allow" for i, b in zip(best, blocked)]
            yield frame

    at = F.instr("url", "://")
    rest = F.when(at > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    split = pages.select("page_id", F.coalesce(rest, F.lit("")).alias("rest"))
    host = F.regexp_extract("rest", r"^[^/?#]*", 0)
    parts = split.select("page_id", F.translate(host, upper, lower).alias("host"), F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"))
    return parts.mapInPandas(judge, "page_id long, host string, path string, rule string, verdict string")


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's URL judged: page_id, host, path, rule, verdict."""
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url"))
