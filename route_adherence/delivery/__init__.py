"""Message delivery: the send queue, send order and delivery status."""
