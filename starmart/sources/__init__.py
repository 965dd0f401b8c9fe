"""Reading the inputs and the warehouse tables."""

from starmart.sources.inputs import DeliveryInputs, Inputs, read_count_csv, read_weather_text
from starmart.sources.warehouse import Warehouse

__all__ = ["DeliveryInputs", "Inputs", "Warehouse", "read_count_csv", "read_weather_text"]
