"""The run log and the begin times, health reports, alerts and forecasts derived from it."""
