from comeback.cli import main

main()
