"""DuckDB reference queries for the customer jobs that have a single correct result."""

from starloom.plans.sql import total

ERASED_CUSTOMERS = f"""
SELECT customerid, max(starttime) AS last_start, count(*) AS sessions, sum(l)::BIGINT AS links,
       sum(p)::BIGINT AS payments, {total("amountbilled")} AS billed
FROM (SELECT *, (SELECT count(*) FROM oltp_session_services WHERE sessionid = s.sessionid) AS l,
                (SELECT count(*) FROM oltp_payments WHERE sessionid = s.sessionid) AS p
      FROM oltp_sessions s SEMI JOIN oltp_customers USING (customerid))
GROUP BY customerid HAVING count(*) = count(*) FILTER (starttime < '2024-07-01')
"""

LINKED_ACCOUNTS = """
WITH RECURSIVE contacts AS (
    SELECT customerid, 'email ' || lower(trim(customeremail, ' ')) AS contact
    FROM oltp_customers WHERE trim(customeremail, ' ') <> ''
    UNION ALL
    SELECT customerid, regexp_replace(customerphone, '[^0-9]', '', 'g') AS digits
    FROM oltp_customers WHERE length(digits) >= 8
),
reached AS (
    SELECT customerid, customerid AS other FROM oltp_customers
    UNION
    SELECT r.customerid, b.customerid
    FROM reached r JOIN contacts a ON a.customerid = r.other JOIN contacts b USING (contact)
)
SELECT customerid, min(other) AS master_id, count(*) AS accounts FROM reached GROUP BY 1
"""
