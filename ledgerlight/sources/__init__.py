from ledgerlight.sources.tables import read_table, SCHEMAS
