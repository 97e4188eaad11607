"""The jobs: warehouse build, reports, delivery analytics, the delivery-time
model, data-quality checks and the load jobs."""
