"""Regex rules for secret detection."""

import hashlib
import json
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class Rule:
    """A rule that flags matches of `pattern` as secrets of type `kind`.

    If `confirm` is set, that regex must also be found within the matched text.
    """

    kind: str
    pattern: str
    confirm: str | None = None

    @property
    def version(self) -> str:
        """Hash of the rule definition, so that any change to the rule triggers a rescan."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


_ASSIGNMENT = r"""(?i:passw(?:or)?d|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"

GENERIC_RULES = (
    Rule("assign", f"{_ASSIGNMENT}{_VALUE}+", confirm=f"^{_ASSIGNMENT}{_VALUE}{{6}}"),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{1,31}-----)?",
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe_key", r"sk_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer_token", r"Bearer [A-Za-z0-9._~+/-]{20,}=*", confirm="[0-9]"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)

RULES = GENERIC_RULES + FORMAT_RULES
