-- Every row with all that the gated import works out for it, whether or not the row gets that far.
WITH costed AS (
    SELECT * EXCLUDE (failed_gate, error_description), failed_gate AS invalid_at, error_description AS complaint,
        CASE WHEN input_cost > 0 THEN 'input' WHEN managerial_first > 0 THEN 'catalog' ELSE 'default' END
            AS cost_source,
        CASE cost_source
            WHEN 'input' THEN input_cost
            WHEN 'catalog' THEN trunc(managerial_first, 6)
            ELSE 1
        END::DECIMAL(30, 6) AS unit_cost,
        CASE cost_source
            WHEN 'catalog' THEN 'Produto sem custo, assumiu o custo do cadastro'
            WHEN 'default' THEN 'Produto sem custo, assumiu R$$ 1.00'
        END AS note
    FROM $validated_rows
    JOIN $resolve_products_gated USING (row_id)
    LEFT JOIN $catalog_costs USING (product_id, variant_id, company_id)
),
assessed AS (
    SELECT *,
        coalesce(invalid_at, CASE
            WHEN product_id IS NULL THEN 4 WHEN lot_controlled THEN 5 WHEN unit_cost >= 1000000000 THEN 6
        END) AS failed_gate,
        coalesce(failed_gate, 6) = 6 AS numbered
    FROM costed
)
SELECT *,
    CASE failed_gate
        WHEN 4 THEN 'Produto não localizado'
        WHEN 5 THEN 'Produto controla lote. Rotina de importacao nao esta preparada para aceitar lotes'
        WHEN 6 THEN 'constraint'
        ELSE complaint
    END AS error_description,
    if(numbered, dense_rank() OVER (PARTITION BY numbered ORDER BY company_id, location_id, count_date), NULL)
        AS sheet_id,
    if(numbered, row_number() OVER (PARTITION BY numbered ORDER BY company_id, location_id, count_date, row_id), NULL)
        AS line_no
FROM assessed
