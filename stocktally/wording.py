"""Portuguese headers, labels and messages that count file producers and log and report consumers depend on."""

# The twelve fields of a count file with their header names, in file order.
HEADERS = {
    "key_mode": "Condicao",
    "product_code": "Codigo_Produto",
    "variant_code": "Codigo_Produto_Derivado",
    "external_code": "Codigo_Produto_Externo",
    "barcode_text": "Codigo_Barras",
    "description": "Descricao",
    "date_text": "Data_Balanco",
    "company_text": "Empresa",
    "location_text": "Local_Estoque",
    "lot_text": "Lote",
    "quantity_text": "Quantidade",
    "cost_text": "Custo_Unitario",
}

# Placeholder strings that spreadsheets and scripts write for missing values.
NULL_PLACEHOLDERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Row statuses in the log.
SUCCESS = "Success"
ERROR = "Error"

# Rejection reasons.
INVALID_FIELD_MESSAGES = {
    field: f"Dado em {header} invalido" for field, header in HEADERS.items()
}
LOT_NOT_SUPPORTED = "Rotina de importacao nao esta preparada para aceitar lotes"
LOT_CONTROLLED = (
    "Produto controla lote. Rotina de importacao nao esta preparada para aceitar lotes"
)
PRODUCT_UNKNOWN = "Produto não localizado"
COMPANY_UNKNOWN = "Empresa não existe no sistema!"
LOCATION_UNKNOWN = "Local de estoque não existe no sistema para a empresa!"
QUANTITY_INVALID = "Quantidade Inválida!"
DATE_INVALID = "Data inválida!"
CONSTRAINT = "constraint"

# Step name recorded in the run log for each validation gate. The label for gate 3 depends on the row's mode.
GATE_STEPS = {
    1: "Data validator 1",
    2: "Data validador 2",
    3: "Data validator",
    4: "Filter produto",
    5: "Filter controla lote",
    6: "Table output",
}

# Step name recorded in the staging table for each check of the accumulating import.
CHECK_STEPS = {
    "mode": "atualizar_mapeamentos",
    "product": "atualizar_mapeamentos",
    "company": "ajusta_empresa",
    "location": "ajusta_local_estoque",
    "quantity": "ajusta_qtd",
    "cost": "ajusta_custo",
    "date": "ajustar_datas",
}

# Notes for costs imputed during an import.
COST_FROM_CATALOG = "Produto sem custo, assumiu o custo do cadastro"
COST_BY_DEFAULT = "Produto sem custo, assumiu R$ 1.00"
COST_CHANGED = "Custo alterado para o custo do produto no sistema."

# Notes on how a row's product was resolved; %s is replaced with the raw input keys.
MAPPING_NOTES = {
    "CPD": "Mapeado via CPD - IDs diretos - Validação OK",
    "CPE": "Mapeado via CPE - Prod: %s",
    "CBA": "Mapeado via CBA - Cód.Barras: %s",
    "CCO": "Mapeado via CCO - Prod: %s, Deriv: %s",
}
IDS_NOT_FOUND = "Mapeado via CPD - IDs diretos - ERRO: IDs não encontrados"

# Constant values written to the stock tables.
DEFAULT_LOT = "GERAL"
CONVERTED_COUNT = "ORIGINÁRIO DE CONVERSAO PY"
GENERIC_PRODUCT = "PRODUTO GENERICO"
GENERIC_VARIANT = "PRODUTO_GENERICO"

# Column headers for the import reports, in addition to HEADERS.
REPORT_HEADERS = {
    "error_description": "Error_Description",
    "new_cost": "Custo_Unitario_Novo",
    "note": "Observacao",
}

# Column headers for the audit reports.
AUDIT_HEADERS = {
    "product_id": "IDPRODUTO",
    "variant_id": "IDSUBPRODUTO",
    "short_name": "DESCRRESPRODUTO",
    "lot_flag": "FLAGLOTE",
    "quantity": "QUANTIDADE (BALANCO)",
    "unit_cost": "CUSTO (BALANCO)",
    "company_id": "IDEMPRESA (BALANCO)",
    "company_name": "RAZAOSOCIAL",
    "location_id": "IDLOCALESTOQUE (BALANCO)",
    "location_name": "DESCRLOCAL",
    "sheet_id": "IDPLANILHA (BALANCO)",
    "lot_id": "IDLOTE (BALANCO)",
}
