"""Statistical models of prices, demand and survival, fitted on all current rows."""
