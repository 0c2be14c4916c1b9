-- Every cleaned row with its values, its site and the result of gates 1 to 3.
WITH numbered AS (
    SELECT *,
        CASE WHEN company_text SIMILAR TO '[0-9]+' THEN try_cast(company_text AS BIGINT) END AS company,
        CASE WHEN location_text SIMILAR TO '[0-9]+' THEN try_cast(location_text AS BIGINT) END AS place
    FROM $clean_count_rows JOIN $parse_values_gated USING (row_id)
),
with_company AS (
    SELECT *, (SELECT min(c.company_id) FROM companies c WHERE c.company_id = company) AS company_id
    FROM numbered
),
with_site AS (
    SELECT *, (
        SELECT min(l.location_id) FROM stock_locations l
        WHERE l.location_id = place AND coalesce(l.owner_company_id, r.company_id) = r.company_id
    ) AS location_id
    FROM with_company r
),
checked AS (
    SELECT *,
        concat_ws(' | ',
            if(coalesce(company_text, '') NOT SIMILAR TO '[0-9]+', 'Dado em Empresa invalido', NULL),
            if(coalesce(location_text, '') NOT SIMILAR TO '[0-9]+', 'Dado em Local_Estoque invalido', NULL)
        ) AS gate1,
        concat_ws(' | ',
            if(key_mode IN ('CPD', 'CPE', 'CBA', 'CCO'), NULL, 'Dado em Condicao invalido'),
            if(company_id IS NULL, 'Dado em Empresa invalido', NULL),
            if(input_cost IS NULL, 'Dado em Custo_Unitario invalido', NULL),
            if(quantity > 0, NULL, 'Dado em Quantidade invalido'),
            if(location_id IS NULL, 'Dado em Local_Estoque invalido', NULL),
            if(count_date IS NULL, 'Dado em Data_Balanco invalido', NULL),
            if(lot_text IS NULL, NULL, 'Rotina de importacao nao esta preparada para aceitar lotes')
        ) AS gate2,
        CASE key_mode
            WHEN 'CPD' THEN concat_ws(' | ',
                if(product_code SIMILAR TO '[0-9]+', NULL, 'Dado em Codigo_Produto invalido'),
                if(variant_code SIMILAR TO '[0-9]+', NULL, 'Dado em Codigo_Produto_Derivado invalido'))
            WHEN 'CCO' THEN concat_ws(' | ',
                if(length(product_code) <= 100, NULL, 'Dado em Codigo_Produto invalido'),
                if(length(variant_code) <= 100, NULL, 'Dado em Codigo_Produto_Derivado invalido'))
            WHEN 'CPE' THEN if(external_code SIMILAR TO '[0-9]+', '', 'Dado em Codigo_Produto_Externo invalido')
            WHEN 'CBA' THEN if(barcode_text SIMILAR TO '[0-9]+', '', 'Dado em Codigo_Barras invalido')
        END AS gate3
    FROM with_site
)
SELECT * EXCLUDE (company, place, gate1, gate2, gate3),
    CASE WHEN gate1 <> '' THEN 1 WHEN gate2 <> '' THEN 2 WHEN gate3 <> '' THEN 3 END AS failed_gate,
    coalesce(nullif(gate1, ''), nullif(gate2, ''), nullif(gate3, '')) AS error_description
FROM checked
