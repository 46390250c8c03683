"""DuckDB SQL stating what the boundary jobs return, over the input tables as views."""

from __future__ import annotations

from agentlens.functions import rules as R
from agentlens.functions.network import cidr_bounds


def _any(column: str, needles: list[str]) -> str:
    if not needles:
        return "false"
    return "(" + " OR ".join(f"contains({column}, '{n}')" for n in needles) + ")"


_OCTET = "(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_INSIDE = " OR ".join(f"ipnum BETWEEN {lo} AND {hi}" for lo, hi in map(cidr_bounds, R.ALLOWED_NETWORKS))
_PORTS = ", ".join(str(p) for p in R.SUSPICIOUS_PORTS)
_MALWARE = ", ".join(str(p) for p in R.MALWARE_PORTS)

SCORED_CTE = f"""
WITH ev AS (
  SELECT ts AT TIME ZONE 'UTC' AS ts, event_type, pid, ppid, uid, comm, args, metadata,
         TRY_CAST(args AS JSON) AS j
  FROM boundary_events),
f AS (
  SELECT *, coalesce(json_extract_string(j, '$.filename'), '') AS filename,
         coalesce(json_extract_string(j, '$.address'), '') AS address,
         coalesce(json_extract_string(j, '$.direction'), '') AS direction,
         CASE WHEN json_type(j, '$.dport') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract_string(j, '$.dport') AS BIGINT) END AS dport
  FROM ev),
ip AS (
  SELECT *, CASE WHEN regexp_full_match(address, '{_OCTET}\\.{_OCTET}\\.{_OCTET}\\.{_OCTET}')
                 THEN CAST(split_part(address, '.', 1) AS BIGINT) * 16777216
                      + CAST(split_part(address, '.', 2) AS BIGINT) * 65536
                      + CAST(split_part(address, '.', 3) AS BIGINT) * 256
                      + CAST(split_part(address, '.', 4) AS BIGINT) END AS ipnum
  FROM f),
ins AS (SELECT *, coalesce({_INSIDE}, false) AS inside FROM ip),
scored AS (
  SELECT *, greatest(0.0, least(1.0,
    CASE WHEN event_type = 'process_exec'
           THEN (CASE WHEN {_any('filename', R.SUSPICIOUS_PROCESSES)} THEN 0.5 ELSE 0.0 END)
                - (CASE WHEN {_any("coalesce(comm, '')", R.WHITELISTED_PROCESSES)} THEN 0.3 ELSE 0.0 END)
         WHEN event_type = 'network_connect'
           THEN (CASE WHEN {_any('address', R.SUSPICIOUS_DOMAINS)} THEN 0.8 ELSE 0.0 END)
                + (CASE WHEN dport IN ({_PORTS}) THEN 0.7 ELSE 0.0 END)
                + (CASE WHEN direction = 'egress' AND NOT inside THEN 0.4 ELSE 0.0 END)
         ELSE 0.0 END)) AS threat_score
  FROM ins),
judged AS (
  SELECT *,
    CASE WHEN threat_score >= 0.8 THEN 'QUARANTINE'
         WHEN event_type = 'process_exec' AND regexp_matches(coalesce(args, ''), '(^|[^A-Za-z0-9_])(nc|netcat|ncat)([^A-Za-z0-9_]|$)') THEN 'BLOCK'
         WHEN event_type = 'process_exec' AND contains(coalesce(args, ''), 'rm -rf') THEN 'BLOCK'
         WHEN event_type = 'process_exec' AND regexp_matches(coalesce(args, ''), 'curl[^\\n]*http://') THEN 'ALERT'
         WHEN event_type = 'network_connect' AND dport IN ({_MALWARE}) THEN 'QUARANTINE'
         WHEN event_type = 'network_connect' AND NOT inside THEN 'ALERT'
         ELSE 'ALLOW' END AS action,
    CASE WHEN threat_score >= 0.8 THEN 'High threat score: ' || printf('%.2f', threat_score)
         WHEN event_type = 'process_exec' AND regexp_matches(coalesce(args, ''), '(^|[^A-Za-z0-9_])(nc|netcat|ncat)([^A-Za-z0-9_]|$)') THEN 'Suspicious network tool'
         WHEN event_type = 'process_exec' AND contains(coalesce(args, ''), 'rm -rf') THEN 'Destructive command'
         WHEN event_type = 'process_exec' AND regexp_matches(coalesce(args, ''), 'curl[^\\n]*http://') THEN 'HTTP traffic detected'
         WHEN event_type = 'network_connect' AND dport IN ({_MALWARE}) THEN 'Known malware port'
         WHEN event_type = 'network_connect' AND NOT inside THEN 'External network connection'
         ELSE 'No policy match' END AS reason
  FROM scored)
"""

BOUNDARY_SCORE_SQL = SCORED_CTE + "SELECT ts, event_type, pid, comm, args, threat_score FROM judged"

NETWORK_ALLOWLIST_SQL = SCORED_CTE + """
SELECT ts, pid, address, inside FROM judged WHERE event_type = 'network_connect'
"""

_NUMBER = """CASE WHEN regexp_full_match({0}, '([0-9]{{1,3}}[.]){{3}}[0-9]{{1,3}}')
  AND list_max(list_transform(string_split({0}, '.'), lambda x: CAST(x AS BIGINT))) < 256
  THEN list_reduce(list_transform(string_split({0}, '.'), lambda x: CAST(x AS BIGINT)), lambda a, b: a * 256 + b) END"""

LISTED_CONNECTIONS_SQL = f"""
WITH made AS (
  SELECT seq, ts AT TIME ZONE 'UTC' AS ts, pid, coalesce(json_extract_string(TRY_CAST(args AS JSON), '$.address'), '') AS address
  FROM container_events WHERE event_type = 'network_connect'),
numbered AS (SELECT *, {_NUMBER.format("address")} AS number FROM made),
listed AS (
  SELECT *, {_NUMBER.format("string_split(cidr, '/')[1]")} AS number,
         CASE WHEN NOT contains(cidr, '/') THEN 32 WHEN regexp_full_match(cidr, '[^/]*/[0-9]{{1,2}}') THEN TRY_CAST(string_split(cidr, '/')[2] AS INTEGER) END AS prefix_length
  FROM network_ranges)
SELECT m.seq, m.ts, m.pid, m.address, l.entry_id, l.cidr, l.prefix_length, l.label
FROM numbered m JOIN listed l ON l.prefix_length <= 32 AND m.number >> (32 - l.prefix_length) = l.number >> (32 - l.prefix_length)
QUALIFY row_number() OVER (PARTITION BY m.seq ORDER BY l.prefix_length DESC, l.listed_at DESC, l.entry_id DESC) = 1
"""

POLICY_VERDICT_SQL = SCORED_CTE + "SELECT ts, event_type, pid, args, threat_score, action, reason FROM judged"

BOUNDARY_ALERTS_SQL = SCORED_CTE + """
SELECT ts, event_type, pid, action, reason, threat_score,
       CASE WHEN action = 'QUARANTINE' THEN '[QUARANTINE] PID ' || pid || ' - ' || reason
            ELSE '[' || action || '] ' || event_type || ' from PID ' || pid || ': ' || reason END AS message,
       action = 'QUARANTINE' AS containment_requested
FROM judged WHERE action <> 'ALLOW'
"""

BOUNDARY_HIGH_THREAT_SQL = SCORED_CTE + """
SELECT ts, event_type, pid, comm, args, threat_score FROM judged WHERE threat_score >= 0.5
"""

BOUNDARY_RECENT_SQL = SCORED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY ts DESC, pid DESC, event_type DESC, comm DESC, args DESC) AS INTEGER) AS rank,
       ts, event_type, pid, comm, args, threat_score
FROM judged ORDER BY ts DESC, pid DESC, event_type DESC, comm DESC, args DESC LIMIT 100
"""

PROCESS_PROFILE_SQL = SCORED_CTE + """
SELECT pid, count(*) AS total_events, avg(threat_score) AS avg_threat_score, max(ts) AS last_event_time,
       list_sort(list_distinct(list(event_type))) AS event_types
FROM judged GROUP BY pid
"""

BOUNDARY_COUNTS_SQL = "SELECT event_type, count(*) AS event_count FROM boundary_events GROUP BY event_type"

BOUNDARY_RATE_LIMITS_SQL = """
SELECT pid, 'syscalls_per_second' AS limit_type, date_trunc('second', ts AT TIME ZONE 'UTC') AS window_start,
       count(*) AS event_count
FROM boundary_events WHERE event_type = 'syscall' GROUP BY ALL HAVING count(*) > 1000
UNION ALL
SELECT pid, 'connections_per_minute', date_trunc('minute', ts AT TIME ZONE 'UTC'), count(*)
FROM boundary_events WHERE event_type = 'network_connect' GROUP BY ALL HAVING count(*) > 100
"""

BOUNDARY_RETENTION_SQL = """
SELECT ts AT TIME ZONE 'UTC' AS ts, event_type, pid, ppid, uid, comm, args, metadata FROM boundary_events
WHERE (ts AT TIME ZONE 'UTC') + INTERVAL 7 DAY > TIMESTAMP '2027-01-01 00:00:00'
"""

BOUNDARY_SUMMARY_SQL = SCORED_CTE + """
, per_type AS (SELECT event_type, count(*) AS n, count_if(threat_score >= 0.5) AS high FROM judged GROUP BY event_type)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_events, CAST(coalesce(sum(high), 0) AS BIGINT) AS high_threat_count,
       coalesce(map_from_entries(list(struct_pack(k := event_type, v := n))), MAP {}) AS event_counts
FROM per_type
"""
