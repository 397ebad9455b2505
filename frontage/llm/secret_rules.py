"""Regex rules for detecting credentials in text."""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Rule:
    """A regex-based secret detection rule.

    In each leftmost, non-overlapping match, capture group ``group`` is a secret if it has at least ``min_length``
    characters. A finding spans the secret, or the entire match if ``whole_match`` is set.
    ``pattern`` must be valid in both Python and RE2. Character classes and case folding are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    hint: str | None = None
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A version identifier that changes with any edit that could affect the rule's findings."""
        span_spec = f"{self.group} in match" if self.whole_match else self.group
        rule_hash = hashlib.sha256(
            f"{span_spec}:{self.min_length}:{self.pattern}".encode()
        )
        return f"{self.kind}@{rule_hash.hexdigest()[:12]}"

    @property
    def sieve(self) -> str:
        """A prefilter regex with no false negatives. Rules whose ``pattern`` matches too often supply a ``hint``."""
        return self.hint or self.pattern

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield match.span() if self.whole_match else (start, end)


# Values assigned to credential-like names, access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]+", min_length=24, hint=r"[0-9a-f]{24}"),
)

# Credentials in publicly documented formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule(
        "prefixed_token",
        r"\b(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    Rule(
        "web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    Rule(
        "url_password",
        r"://[^\s:/@]+:([A-Za-z0-9%!$&*+,;=._~-]+)@",
        group=1,
        min_length=4,
    ),
    Rule("bearer", r"\bBearer ([A-Za-z0-9._~+/-]+=*)", group=1, min_length=20),
)

RULES = BASE_RULES + FORMAT_RULES
# Reports cover the whole assignment, including the name, whereas redaction removes only the value.
REPORT_RULES = (
    *(replace(rule, whole_match=rule.group > 0) for rule in BASE_RULES),
    *FORMAT_RULES,
)
