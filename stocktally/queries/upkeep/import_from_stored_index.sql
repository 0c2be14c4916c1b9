FROM $import_gated
