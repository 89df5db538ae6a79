"""Column names of the sales tables."""

ROW_ID = "row_id"
REQUEST_ID = "id"
REVISION_ID = "revision_id"

WEEK = "semana"
DEPOT = "agencia_id"
CHANNEL = "canal_id"
ROUTE = "ruta_sak"
CLIENT = "cliente_id"
PRODUCT = "producto_id"
SALES = "venta_uni_hoy"
RETURNS = "dev_uni_proxima"
DEMAND = "demanda_uni_equil"

ID_COLUMNS = (DEPOT, CHANNEL, ROUTE, CLIENT, PRODUCT)
MEASURES = (SALES, RETURNS, DEMAND)
HISTORY_COLUMNS = (WEEK, *ID_COLUMNS, *MEASURES)

# Report column name for the median of each measure.
MEDIAN_NAMES = {
    SALES: "median_sales",
    RETURNS: "median_return",
    DEMAND: "median_demand",
}

# Column names as they appear in the CSV headers.
DEMAND_FIELD = "Demanda_uni_equil"
ID_FIELDS = ("Agencia_ID", "Canal_ID", "Ruta_SAK", "Cliente_ID", "Producto_ID")
HISTORY_FIELDS = (
    "Semana",
    *ID_FIELDS,
    "Venta_uni_hoy",
    "Dev_uni_proxima",
    DEMAND_FIELD,
)
