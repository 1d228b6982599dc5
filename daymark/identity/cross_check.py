"""DuckDB reference queries used in tests to validate the Spark identity jobs."""

from string import ascii_lowercase, ascii_uppercase

from daymark.cross_check import PAIRS


def cluster_ids_sql(users_table: str) -> str:
    """Build a subquery for each row's ``cluster_id``, the minimum id in its connected component."""
    return f"""(
    WITH RECURSIVE keys AS (
        SELECT id, 'u' || uuid AS key FROM {users_table} WHERE uuid != ''
        UNION ALL
        SELECT id, 'm' || regexp_replace(mobile, '[^0-9]', '', 'g') FROM {users_table}
        WHERE regexp_matches(mobile, '[0-9]')
        UNION ALL
        SELECT id, 'e' || translate(trim(email, ' '), '{ascii_uppercase}', '{ascii_lowercase}')
        FROM {users_table} WHERE contains(email, '@')),
    spokes AS (SELECT id, min(id) OVER (PARTITION BY key) AS hub FROM keys QUALIFY id != hub),
    edges AS (SELECT id AS a, hub AS b FROM spokes UNION SELECT hub, id FROM spokes),
    reached (id, origin) AS (
        SELECT id, id FROM {users_table}
        UNION
        SELECT b, origin FROM reached JOIN edges ON a = id WHERE origin < b)
    SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id)"""


CLUSTERS_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
    FROM {cluster_ids_sql("app_users")}"""

PLATFORM_IDENTITIES_SQL = f"""
    SELECT coalesce(p.device_type, -1) AS device_type, count(DISTINCT uuid) AS accounts,
           count(DISTINCT contact) AS contacts, count(DISTINCT cluster_id) AS people
    FROM {PAIRS} p JOIN {cluster_ids_sql("app_users")} USING (id)
    GROUP BY ROLLUP (p.device_type)"""

DISTANCE_TO_CLOSED_SQL = """
    WITH RECURSIVE links AS (
        SELECT DISTINCT user_id, device_id FROM user_devices
        WHERE device_id != '' AND user_id IN (SELECT uuid FROM app_users)),
    reached (uuid, hops, nearest_closed) USING KEY (uuid) AS (
        SELECT DISTINCT uuid, 0, uuid FROM app_users WHERE status != 0 AND uuid IS NOT NULL
        UNION ALL
        SELECT far.user_id, min(hops) + 1, min(nearest_closed)
        FROM reached JOIN links near ON near.user_id = uuid JOIN links far USING (device_id)
        WHERE far.user_id NOT IN (SELECT uuid FROM recurring.reached)
        GROUP BY far.user_id)
    SELECT * FROM reached"""
