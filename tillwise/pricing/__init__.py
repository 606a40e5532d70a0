"""Price and promotion analytics, price forecasts, pricing bandits and apartment valuation."""
