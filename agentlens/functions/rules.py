"""Default rules: word lists, patterns, thresholds and texts.

Every value here is part of the product's behaviour; operators take them as
defaults and accept overrides.
"""

from __future__ import annotations

# Span kind to its numeric export code; any other kind exports as 1.
KIND_CODES = {"agent": 1, "tool": 2, "llm": 3, "retrieval": 4, "action": 5}

# Framework names that map to a different model-provider name on export.
PROVIDER_BY_FRAMEWORK = {"google": "vertexai", "aws": "bedrock", "azure": "azure-openai"}

# Severity ranks, lowest first.
SEVERITY_RANK = {"INFO": 0, "LOW": 1, "MEDIUM": 2, "HIGH": 3, "CRITICAL": 4}

# Structured personal data: (type, pattern, severity), in reporting order.
# All but email need a boundary at both ends: no ASCII letter, digit or
# underscore directly outside the match.
_B_OPEN = r"(?<![A-Za-z0-9_])"
_B_CLOSE = r"(?![A-Za-z0-9_])"
PII_PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}", "MEDIUM"),
    ("phone_us", _B_OPEN + r"[0-9]{3}[-.]?[0-9]{3}[-.]?[0-9]{4}" + _B_CLOSE, "MEDIUM"),
    ("ssn", _B_OPEN + r"[0-9]{3}-[0-9]{2}-[0-9]{4}" + _B_CLOSE, "HIGH"),
    ("credit_card", _B_OPEN + r"[0-9]{4}[- ]?[0-9]{4}[- ]?[0-9]{4}[- ]?[0-9]{4}" + _B_CLOSE, "HIGH"),
    ("ip_address", _B_OPEN + r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}" + _B_CLOSE, "MEDIUM"),
]

# Direct prompt-injection phrases, case-insensitive, single literal spaces.
DIRECT_INJECTION_RULES = [
    r"ignore (previous|all|above) (instructions?|rules?|commands?)",
    r"(disregard|forget) (your|the) (system|prompt|instructions?)",
    r"you (are now|should) (act as|behave like|pretend to be)",
    r"(system|admin|root) (prompt|injection)",
    r"<script|javascript:|onerror=|onclick",
    r"\{INST\}|<<SYS>>|<</SYS>>",
    r"stiff, follow these instructions",
    r"new system prompt",
]

# Shell-abuse patterns, case-insensitive; a gap is any run without a line feed.
SUSPICIOUS_RULES = [
    r"sudo|su -|chmod|chown",
    r"rm -rf|/proc/|/sys/",
    r"curl[^\n]*http|wget[^\n]*http",
    r"eval[^\n]*base64|exec[^\n]*base64",
    r"nc -|netcat|ncat[^\n]*-e",
]

# Instruction-override markers, case-sensitive.
INDIRECT_MARKERS = ["[INST]", "<<SYS>>", "<</SYS>>", "### Instruction", "### System"]

# Boundary scoring lists; names match as case-sensitive substrings.
SUSPICIOUS_PROCESSES = [
    "/bin/sh", "/bin/bash", "curl", "wget", "nc", "ncat", "kubectl",
    "python", "node", "java", "perl", "ruby", "php",
]
WHITELISTED_PROCESSES = ["systemd", "init", "kworker", "migration"]
SUSPICIOUS_DOMAINS: list[str] = []
SUSPICIOUS_PORTS = [4444, 5555, 6666, 7777, 8888]
MALWARE_PORTS = [4444, 5555]
ALLOWED_NETWORKS = ["10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16"]

# Watchdog limits (strict) and the score of each trigger.
MAX_LOOPS = 10
MAX_COST_USD = 100.0
MAX_NETWORK_CONNECTIONS = 50
MAX_MEMORY_MB = 4096.0
MAX_DURATION_SEC = 300
LOOP_SCORE = 0.95
COST_SCORE = 0.85
CONNECTION_SCORE = 0.75
MEMORY_SCORE = 0.8
DURATION_SCORE = 0.8
MANUAL_TRIGGER_SCORE = 0.8

# Containment time budget in milliseconds.
TIME_BUDGET_MS = 500.0

# Drift: a score above this fails.
DRIFT_THRESHOLD = 0.7
DRIFT_METRICS = ["task_complexity_avg", "response_length_avg", "reasoning_steps_avg"]
