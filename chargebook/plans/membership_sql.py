"""DuckDB SQL equivalents of the `membership` jobs."""

_CONTACT_TOO_WIDE = """(
    greatest(length(rtrim(street, ' ')), length(rtrim(city, ' '))) > 15
    OR greatest(length(rtrim(state_prov, ' ')), length(rtrim(country, ' '))) > 2
    OR length(rtrim(mail_code, ' ')) > 10 OR length(rtrim(phone_no, ' ')) > 13) IS TRUE"""

VALIDATED_ENROLMENTS_CTE = f"""
enrolments AS (
    SELECT seq, member_no, coalesce(fault, CASE
        WHEN row_number() OVER (PARTITION BY member_no, fault ORDER BY seq) > 1
          OR member_no IN (SELECT member_no FROM members) THEN 'Duplicate key'
        ELSE 'accepted' END) AS outcome,
        left(street, 15) AS street, rtrim(phone_no, ' ') AS phone_no
    FROM (
        SELECT DISTINCT *, CASE
            WHEN {_CONTACT_TOO_WIDE}
              OR greatest(length(rtrim(lastname, ' ')), length(rtrim(firstname, ' '))) > 15
              OR length(rtrim(middleinitial, ' ')) > 1 OR length(rtrim(member_code, ' ')) > 2
                THEN 'Invalid value'
            WHEN (corp_no IN (SELECT corp_no FROM corporations)) IS NOT TRUE
                THEN 'Corporation does not exist'
            WHEN (region_no IN (SELECT region_no FROM regions)) IS NOT TRUE
                THEN 'Region does not exist'
            WHEN member_no IS NULL THEN 'Missing key' END AS fault
        FROM member_calls
    )
)"""

VALID_CONTACT_CALLS_CTE = f"""
valid_contacts AS (
    SELECT DISTINCT member_no, seq, left(street, 15) AS street, left(city, 15) AS city,
           rtrim(state_prov, ' ') AS state_prov, rtrim(country, ' ') AS country,
           rtrim(mail_code, ' ') AS mail_code, rtrim(phone_no, ' ') AS phone_no
    FROM (FROM contact_calls WHERE NOT ({_CONTACT_TOO_WIDE}))
)"""

_CONTACT_STATES_CTE = f"""{VALID_CONTACT_CALLS_CTE},
states AS (
    SELECT member_no, NULL::BIGINT AS seq, street, city, state_prov, country, mail_code, phone_no
    FROM members
    UNION ALL FROM valid_contacts SEMI JOIN members USING (member_no)
)"""

ADD_MEMBERS = (
    f"WITH {VALIDATED_ENROLMENTS_CTE} SELECT seq, member_no, outcome FROM enrolments"
)

UPDATE_MEMBER_CONTACTS = f"""
WITH {_CONTACT_STATES_CTE}
SELECT * EXCLUDE (seq), seq AS applied_seq FROM states
QUALIFY row_number() OVER (PARTITION BY member_no ORDER BY seq DESC NULLS LAST) = 1"""

MEMBER_CONTACT_HISTORY = f"""
WITH {_CONTACT_STATES_CTE},
changes AS (
    SELECT *, [street, city, state_prov, country, mail_code, phone_no] AS fields FROM states
    QUALIFY fields IS DISTINCT FROM
            lag(fields) OVER (PARTITION BY member_no ORDER BY seq NULLS FIRST)
)
SELECT member_no, (row_number() OVER history - 1)::INT AS version_no,
       street, city, state_prov, country, mail_code, phone_no,
       seq AS from_seq, lead(seq) OVER history AS to_seq
FROM changes WINDOW history AS (PARTITION BY member_no ORDER BY seq NULLS FIRST)"""
