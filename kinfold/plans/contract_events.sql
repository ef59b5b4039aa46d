-- Contract event payloads written with plain SQL string building, as an
-- independent statement of what the Spark plan computes.  One row per
-- accounts row: event_key and the payload JSON (null members omitted,
-- timestamps in UTC with milliseconds, relation elements in sort order).
WITH element AS (
    SELECT r.account_id, r.party_id, r.relation_type, r.relation_start_date,
           a.address_line_1, a.address_line_2, a.city, a.postal_code, a.country_of_address, a.address_start_date,
           '{' || concat_ws(',',
               '"partyIdentifier":{"operation":"INSERT"' || coalesce(',"newValue":' || to_json(CAST(r.party_id AS VARCHAR)), '') || '}',
               '"partyRelationshipType":{"operation":"INSERT"' || coalesce(',"newValue":' || to_json(r.relation_type), '') || '}',
               '"partyRelationStartDateTime":{"operation":"INSERT"' || coalesce(',"newValue":' || to_json(strftime(timezone('UTC', r.relation_start_date), '%Y-%m-%dT%H:%M:%S.%gZ')), '') || '}',
               CASE WHEN a.address_line_1 IS NOT NULL THEN
                   '"partyAddress":{"operation":"INSERT","newValue":{' || concat_ws(',',
                       '"addressLine1":' || to_json(a.address_line_1),
                       '"addressLine2":' || to_json(a.address_line_2),
                       '"addressCity":' || to_json(a.city),
                       '"addressPostalCode":' || to_json(a.postal_code),
                       '"addressCountry":' || to_json(a.country_of_address),
                       '"addressStartDate":' || to_json(strftime(a.address_start_date, '%Y-%m-%d'))) || '}}'
               END) || '}' AS element_json
    FROM party_relations r
    LEFT JOIN party_addresses a ON r.party_id = a.party_id
    WHERE r.account_id IS NOT NULL
),
nested AS (
    SELECT account_id,
           '[' || string_agg(element_json, ',' ORDER BY party_id NULLS FIRST, relation_type NULLS FIRST,
                relation_start_date NULLS FIRST, address_line_1 NULLS FIRST, address_line_2 NULLS FIRST,
                city NULLS FIRST, postal_code NULLS FIRST, country_of_address NULLS FIRST,
                address_start_date NULLS FIRST, element_json) || ']' AS relations_json
    FROM element
    GROUP BY account_id
)
SELECT CAST(a.account_id AS VARCHAR) AS event_key,
       '{' || concat_ws(',',
           '"contractIdentifier":{"operation":"INSERT"' || coalesce(',"newValue":' || to_json(CAST(a.account_id AS VARCHAR)), '') || '}',
           '"sourceSystemIdentifier":{"operation":"INSERT"' || coalesce(',"newValue":' || to_json(a.source_sys), '') || '}',
           '"contractStartDateTime":{"operation":"INSERT"' || coalesce(',"newValue":' || to_json(strftime(timezone('UTC', a.account_start_date), '%Y-%m-%dT%H:%M:%S.%gZ')), '') || '}',
           '"contractTitle":{"operation":"INSERT","newValue":[' || concat_ws(',',
               CASE WHEN a.legal_title_1 IS NOT NULL THEN '{"contractTitleLineType":"lgl_ttl_ln_1","contractTitleLine":' || to_json(a.legal_title_1) || '}' END,
               CASE WHEN a.legal_title_2 IS NOT NULL THEN '{"contractTitleLineType":"lgl_ttl_ln_2","contractTitleLine":' || to_json(a.legal_title_2) || '}' END) || ']}',
           '"taxIdentifier":{"operation":"INSERT","newValue":{' || concat_ws(',',
               '"taxIdType":' || to_json(a.tax_id_type),
               '"taxId":' || to_json(a.tax_id)) || '}}',
           '"contractBranchCode":{"operation":"INSERT"' || coalesce(',"newValue":' || to_json(a.branch_code), '') || '}',
           '"contractCountry":{"operation":"INSERT"' || coalesce(',"newValue":' || to_json(a.country), '') || '}',
           '"partyRelations":' || n.relations_json) || '}' AS payload_json
FROM accounts a
LEFT JOIN nested n ON a.account_id = n.account_id
