SELECT * FROM request_puts
