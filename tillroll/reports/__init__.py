"""Business reports on revenue, staff performance, pricing and demand."""
