-- Every row with all that the accumulating import works out for it.
WITH joined AS (
    SELECT * EXCLUDE (note),
        key_mode IN ('CPD', 'CPE', 'CBA', 'CCO') AS known_mode,
        CASE
            WHEN input_cost > 0 OR cost_state = 'too_large' AND trim(cost_text, ' ') NOT LIKE '-%' THEN 'input'
            WHEN invoice_first IS NULL THEN 'unchanged'
            WHEN invoice_first > 0 THEN 'catalog'
            ELSE 'default'
        END AS cost_source
    FROM $stage_count_rows
    JOIN $parse_values_accumulating USING (row_id)
    JOIN $resolve_sites_accumulating USING (row_id)
    JOIN $resolve_products_accumulating USING (row_id)
    LEFT JOIN $catalog_costs USING (product_id, variant_id, company_id)
),
checked AS (
    SELECT *,
        CASE cost_source WHEN 'catalog' THEN trunc(invoice_first, 2) WHEN 'default' THEN 1 ELSE input_cost END
            AS final_cost,
        [fault FOR fault IN [
            if(known_mode, NULL, ['mode', 'atualizar_mapeamentos', 'Dado em Condicao invalido']),
            if(known_mode AND product_id IS NULL,
                ['product', 'atualizar_mapeamentos', 'Produto não localizado'], NULL),
            if(company_id IS NULL, ['company', 'ajusta_empresa', 'Empresa não existe no sistema!'], NULL),
            if(location_id IS NULL,
                ['location', 'ajusta_local_estoque', 'Local de estoque não existe no sistema para a empresa!'], NULL),
            if(quantity >= 0.001 OR quantity_state = 'too_large' AND trim(quantity_text, ' ') NOT LIKE '-%',
                NULL, ['quantity', 'ajusta_qtd', 'Quantidade Inválida!']),
            if(cost_state = 'invalid', ['cost', 'ajusta_custo', 'Dado em Custo_Unitario invalido'], NULL),
            if(count_date IS NULL, ['date', 'ajustar_datas', 'Data inválida!'], NULL)
        ] IF fault IS NOT NULL] AS faults
    FROM joined
)
SELECT *,
    try_cast(final_cost AS DECIMAL(11, 2)) AS unit_cost,
    if(cost_source IN ('catalog', 'default'), 'Custo alterado para o custo do produto no sistema.', NULL) AS note,
    nullif(array_to_string([fault[3] FOR fault IN faults], '|'), '') AS error_description,
    CASE
        WHEN len(faults) > 0 THEN array_to_string([fault[1] FOR fault IN faults], '|')
        WHEN quantity_state = 'too_large' OR final_cost >= 1000000000
            OR final_cost IS NULL AND cost_state = 'too_large' THEN 'constraint'
    END AS errors,
    row_number() OVER (ORDER BY row_id) AS line_no
FROM checked
